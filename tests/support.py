"""Helpers for building small test tables and comparing results."""

import contextlib
import io
import math
from collections import defaultdict
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.sources.catalog import SCHEMAS

NAN = math.nan
INF = math.inf
START = datetime(2025, 3, 1)


def at(seconds=0.0, minutes=0, hours=0, days=0):
    """Return ``START`` plus the given offset. Like all timestamps in these tests, it is a naive datetime in UTC."""
    return START + timedelta(seconds=seconds, minutes=minutes, hours=hours, days=days)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts (which may omit columns). ``schema`` is a table name or DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema=arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def collect_records(result):
    """Collect a DataFrame or Arrow table as a list of dicts."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return table.cast(pa.schema(map(_strip_timezone, table.schema))).to_pylist()


def collect_tuples(result, *columns):
    """Collect the given columns (all by default) as a list of tuples."""
    return [
        tuple(row[name] for name in columns or row) for row in collect_records(result)
    ]


def collect_sorted_tuples(result, *columns):
    return sorted(collect_tuples(result, *columns), key=_sort_key)


def evaluate_expression(spark, data_type, values, expression):
    """Apply a single-column function to each value and return the results in input order."""
    df = make_df(spark, f"place INT, value {data_type}", list(enumerate(values)))
    results = collect_records(
        df.select("place", expression(col("value")).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]


def group_by_key(pairs):
    """Group ``(key, value)`` pairs into a dict of lists."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def read_table_records(folder, name):
    return collect_records(pq.read_table(f"{folder}/{name}.parquet"))


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples match, ignoring order. NaN equals NaN, and floats use a small tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, folder, statement):
    expected = run_sql(folder, statement)
    assert expected.num_rows > 0
    assert_same_rows(
        collect_tuples(result, *expected.column_names), collect_tuples(expected)
    )


def physical_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _strip_timezone(field):
    if pa.types.is_struct(field.type):
        return field.with_type(pa.struct(map(_strip_timezone, field.type)))
    return (
        field.with_type(pa.timestamp("us"))
        if pa.types.is_timestamp(field.type)
        else field
    )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, int | float):
        return (math.isnan(got) and math.isnan(wanted)) or math.isclose(
            got, wanted, rel_tol=1e-9, abs_tol=1e-9
        )
    return got == wanted


def _sort_key(row):
    return tuple(map(_value_sort_key, row))


def _value_sort_key(value):
    """Return a sort key that orders null and NaN deterministically and ignores small floating-point differences."""
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.7g}"))
    return (2, str(value) if isinstance(value, dict) else value)
