"""Strict JSON parsing built on ``from_json``.

On its own, ``from_json`` ignores trailing content after the closing brace and reads the string ``"NaN"`` as a number.
``parse_json`` rejects the unquoted ``NaN`` and ``Infinity`` that sensors send, which this module treats as numbers.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_DECIMAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NUMBER = rf"{_DECIMAL}|NaN|-?Infinity"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_BARE_NAN = rf'\G((?:[^"N]++|{_STRING})*+)NaN'
# The parser also accepts these nonstandard spellings of infinity.
_NONSTANDARD_INFINITY = rf'\A(?:[^"+I]++|{_STRING}|\+(?!I)|I(?!NF))*+(?:\+I|INF)'
# Numbers that round-trip unchanged when the parser reads them as strings.
_ROUND_TRIP_NUMBER = (
    r"(?:-?(?:[1-9]\d{0,6}+|0(?!\.000))\.(?:\d{1,8}+(?<!0)|0)|-?[1-9]\d*+|0)(?![\d.eE])"
)
_UP_TO_NON_ROUND_TRIP_NUMBER = (
    rf'\G((?:[^"\d-]++|{_STRING}|{_ROUND_TRIP_NUMBER}|-(?!\d))*+)({_DECIMAL})(?!\s*+:)'
)
# A Unicode noncharacter, reserved for internal use.
NUMBER_MARKER = "\ufdd0"
# Random sentinel, so that input cannot be crafted to contain it.
_ENVELOPE = uuid.uuid4().hex


def parse_object(text: Column, data_type: StructType | MapType) -> Column:
    """Parse JSON into a struct or map. Return null unless it is exactly one well-formed object of that type.

    The text is wrapped in an array and followed by a sentinel, which forces the parser to consume the entire input.
    """
    if isinstance(data_type, StructType):
        data_type = StructType([*data_type, StructField("end", StringType())])

    def wrap_in_envelope(payload: Column) -> Column:
        has_invalid_inf = (
            payload.contains("INF") | payload.contains("+I")
        ) & payload.rlike(_NONSTANDARD_INFINITY)
        return when(
            ~has_invalid_inf,
            concat(
                lit(f'{{"{_ENVELOPE}":['), payload, lit(f',{{"end":"{_ENVELOPE}"}}]}}')
            ),
        )

    def unwrap_envelope(envelope: Column) -> Column:
        items = envelope[_ENVELOPE]
        return when(
            envelope["broken"].isNull() & (get(items, 1)["end"] == _ENVELOPE),
            get(items, 0),
        )

    schema = (
        StructType().add(_ENVELOPE, ArrayType(data_type)).add("broken", StringType())
    )
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
    return _bind_once(
        from_json(_bind_once(text, wrap_in_envelope), schema, options), unwrap_envelope
    )


def parse_members(text: Column) -> Column:
    """Parse a JSON object into an array of ``(key, string, number)``. Return null if the text is not an object.

    ``string`` and ``number`` are null unless the value has that type. A map of strings cannot distinguish ``1`` from
    ``"1"``, so a space is inserted after every quote before parsing. The space is ignored after a closing quote;
    after an opening quote it becomes a prefix that marks every key and string.
    """

    def strip_markers(marked: Column) -> Column:
        return replace(substr(marked, lit(2)), lit('" '), lit('"'))

    def to_typed_member(entry: Column) -> Column:
        value = entry["value"]
        is_string = value.startswith(" ")
        return struct(
            strip_markers(entry["key"]).alias("key"),
            when(is_string, strip_markers(value)).alias("string"),
            # Spark adds quotes around an unquoted NaN or Infinity.
            when(~is_string, replace(value, lit('"')).try_cast("double")).alias(
                "number"
            ),
        )

    members = parse_object(
        replace(text, lit('"'), lit('" ')), MapType(StringType(), StringType())
    )
    return transform(map_entries(members), to_typed_member)


def get_member(members: Column, key: Column | str) -> Column:
    """Return the ``parse_members`` entry for a key, or null. Duplicate keys resolve to the last occurrence."""
    return try_element_at(
        F.filter(members, lambda member: member["key"] == key), lit(-1)
    )


def is_plain_object(
    text: Column, string_key: str, number_keys: Sequence[str] | None = None
) -> Column:
    """Check for the common payload format: a single-line object with one string field and otherwise only numbers.

    ``number_keys`` optionally restricts the numeric keys. This fast-path check takes a third of the time of
    ``parse_members``, which is still required for any text that does not match.
    """
    return text.rlike(_plain_object_pattern(string_key, number_keys))


def parse_string(text: Column, key: str) -> Column:
    """Extract a field from a JSON object, returning null unless it is a string."""
    fast_path = nullif(regexp_extract(text, _plain_object_pattern(key), 1), lit(""))
    return coalesce(fast_path, get_member(parse_members(text), key)["string"])


def parse_fields(text: Column, string_key: str, number_keys: Sequence[str]) -> Column:
    """Extract the named JSON fields into a struct. Each field is null unless it has the expected type."""

    def members_to_struct(members: Column) -> Column:
        numbers = (get_member(members, key)["number"].alias(key) for key in number_keys)
        return struct(
            get_member(members, string_key)["string"].alias(string_key), *numbers
        )

    schema = StructType(
        [
            StructField(string_key, StringType()),
            *(StructField(k, DoubleType()) for k in number_keys),
        ]
    )
    slow_path = _bind_once(parse_members(text), members_to_struct)
    return when(is_plain_object(text, string_key), from_json(text, schema)).otherwise(
        slow_path
    )


def bare_nan_to_null(text: Column) -> Column:
    """Replace every ``NaN`` outside a JSON string with ``null``."""
    return when(
        text.contains("NaN"), regexp_replace(text, _UP_TO_BARE_NAN, "$1null")
    ).otherwise(text)


def protect_numbers(text: Column) -> Column:
    """Encode JSON numbers that the parser would reformat, such as ``2.10``, as marker-prefixed strings."""
    return regexp_replace(text, _UP_TO_NON_ROUND_TRIP_NUMBER, f'$1"{NUMBER_MARKER}$2"')


def restore_numbers(value_text: Column) -> Column:
    """Restore the original number formatting in a value parsed from ``protect_numbers`` output."""
    restored = regexp_replace(
        value_text, f'^{NUMBER_MARKER}|"{NUMBER_MARKER}([^"]*)"', "$1"
    )
    return when(value_text.contains(NUMBER_MARKER), restored).otherwise(value_text)


def build_message_payload(
    event_time_text: Column, numbers: Mapping[str, Column]
) -> Column:
    """Serialize the event time and non-null numeric fields as a JSON object. Return null if the event time is null.

    ``to_json`` would quote NaN and infinite values, so consumers would read them as strings.
    """
    members = (
        concat(lit(f",{json.dumps(key)}:"), number.cast("string"))
        for key, number in numbers.items()
    )
    return concat(
        lit('{"event_time":"'),
        event_time_text,
        lit('"'),
        concat_ws("", *members),
        lit("}"),
    )


def _plain_object_pattern(
    string_key: str, number_keys: Sequence[str] | None = None
) -> str:
    """Build the regex for ``is_plain_object``. Its only capture group is the string value."""
    escaped_key = re.escape(string_key)
    number_key_pattern = (
        rf'(?!{escaped_key}")\w++'
        if number_keys is None
        else "|".join(map(re.escape, number_keys))
    )
    number_member = rf'"(?:{number_key_pattern})": ?(?:{_NUMBER})'
    string_member = rf'"{escaped_key}": ?"([^"\\\x00-\x1f]*+)"'
    return rf"^\{{(?:{number_member}, ?)*+{string_member}(?:, ?{number_member})*+\}}\z"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return get(transform(array(value), func), 0)
