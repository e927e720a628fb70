import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sensorlake.llm import queries
from sensorlake.llm.repeats import remove_repeats
from sensorlake.llm.suffixes import sort_suffixes
from tests.llm.support import index_by_id, documents, prose, sample_rows
from tests.support import collect_records


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and remaining bytes of each text, as a reference for ``remove_repeats``."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        spans = []
        offset = 0
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        for is_removed, run in groupby(removed_mask.tolist()):
            start, offset = offset, offset + len(list(run))
            spans += [{"start": start, "end": offset}] * is_removed
        yield spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()


def assert_matches_brute_force(docs_df, length, **options):
    rows = collect_records(remove_repeats(docs_df, length, **options))
    assert len(rows) == docs_df.count()
    expected = list(brute_force_remove_repeats([row["text"] for row in rows], length))
    assert [(row["removed_spans"], row["kept_bytes"]) for row in rows] == expected
    return rows


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab", b"\0" * 9, b"abababababab"]), min_size=1
    ),
    st.integers(1, 60),
)
def test_suffixes_are_sorted_to_requested_depth(parts, depth):
    data = b"".join(parts)
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), depth).tolist()
    prefixes = [
        data[start : start + depth]
        for start in suffix_array
        if start + depth <= len(data)
    ]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("length", [3, 40, 400])
def test_edge_case_texts_match_brute_force(spark, length):
    passage = prose(0, 200)
    exact = passage.encode()[:length].decode(errors="ignore")
    short = prose(9, 99).replace("é", "e")[: length - 1]
    texts = [
        (0, f"{prose(1, 80)} {passage} {prose(2, 80)}"),
        (1, f"{passage}|{prose(3, 90)}"),
        (2, exact),
        (3, f"<{short}>"),
        (4, f"({short})"),
        (5, "a" * (length + 1)),
        (6, "b" * length),
        (7, f"{prose(4, 70)} - {prose(4, 70)}"),
        (8, None),
        (9, ""),
        (10, prose(5, 99)),
        (10, prose(5, 99)),
        (10, prose(6, 99)),
        (None, "日本語\0" * 150),
        (None, prose(7, 99)),
        (11, f"{prose(8, 1780)} {passage} {prose(10, 9000)} {'xy' * 20_000}"),
    ]
    assert_matches_brute_force(documents(spark, texts), length)


def test_matches_do_not_cross_document_boundaries(spark):
    text = prose(1, 60).replace("é", "e")[:500]
    docs_df = documents(
        spark,
        [prose(2, 50) + text[:250], text[250:] + prose(3, 50), text],
        partitions=1,
    )
    rows = assert_matches_brute_force(docs_df, 400)
    assert not any(row["removed_spans"] for row in rows)


def test_skewed_anchors_are_split_without_losing_matches(spark):
    passage = prose(0, 60)
    line = prose(1, 20)
    rng = random.Random(0)
    texts = [
        f"{prose(-n, 50)} {rng.choice([passage, line])} {prose(n // 2, 50)}"
        for n in range(4, 90)
    ]
    assert_matches_brute_force(documents(spark, texts), 400, array_bytes=2000)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    conflicting_columns = {
        name: lit(7) for name in ("key", "_key", "bytes", "kept_bytes")
    }
    docs_df = documents(spark, ["abab", "c"]).withColumns(conflicting_columns)
    assert {
        (row["key"], row["_key"], row["bytes"])
        for row in assert_matches_brute_force(docs_df, 2)
    } == {(7, 7, 7)}
    assert remove_repeats(docs_df.limit(0)).count() == 0


def test_query_matches_brute_force(spark, small_folder):
    texts = {doc_id: row["text"] for doc_id, row in sample_rows(small_folder).items()}
    actual = index_by_id(queries.repeated_passages(spark, small_folder))
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(), brute_force_remove_repeats(texts.values(), 400)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert list(actual[doc_id].values()) == [
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        ]
    assert len(actual) == len(texts) and any(
        row["n_removed"] for row in actual.values()
    )
