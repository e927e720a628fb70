import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from sensorlake.llm import queries
from sensorlake.llm.differencing import balanced_partition, fill_windows
from sensorlake.llm.packing import pack_documents, with_stored_position
from sensorlake.llm.tokens import encode, load_vocabulary
from tests.llm.support import documents, prose, sample_rows
from tests.support import group_by_key, collect_records, collect_sorted_tuples

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\0'a1!",
    "  ",
    "\r\n",
    "'s",
    "Zé",
    "日本",
]


@pytest.fixture(scope="module")
def path(tokenizer_folder):
    return queries.tokenizer_path(tokenizer_folder)


def assert_contiguous_packing(chunks, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    sequence_lengths = []
    for spans in group_by_key(
        (chunk["sequence_id"], (chunk["offset"], chunk["length"])) for chunk in chunks
    ).values():
        offsets, lengths = zip(*sorted(spans))
        *expected_offsets, sequence_length = accumulate(lengths, initial=0)
        assert (
            list(offsets) == expected_offsets
            and min(lengths) > 0
            and sequence_length <= capacity
        )
        sequence_lengths.append(sequence_length)
    return sequence_lengths


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("as_text", [False, True])
def test_token_ids_match_reference_tokenizer(tokenizer_folder, name, as_text):
    path = f"{tokenizer_folder}/{name}"
    vocabulary = load_vocabulary(path, as_text)
    reference_tokenizer = Tokenizer.from_file(path)
    fragment_strategy = st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(
        max_size=2
    )
    reference_tokenizer.encode_special_tokens = as_text

    @settings(deadline=None, max_examples=300, database=None)
    @given(st.lists(st.lists(fragment_strategy).map("".join), min_size=1))
    @example(["\n\n", "a  ", "", "b"])
    def assert_matches_reference(texts):
        token_ids, offsets = encode(vocabulary, pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_matches_reference()


def test_balanced_partition_matches_textbook_examples():
    sizes = [8, 7, 6, 5, 4]
    for num_subsets, expected_sums in ((2, [14, 16]), (3, [8, 11, 11])):
        assert (
            sorted(
                sum(sizes[item] for item in subset)
                for subset in balanced_partition(sizes, num_subsets)
            )
            == expected_sums
        )


def test_overflow_adds_window_unless_padding_is_limited():
    assert [len(window) for window in fill_windows([6, 6, 6], 10, None)] == [1, 1, 1]
    assert sorted(
        sum(chunk.length for chunk in window)
        for window in fill_windows([6, 6, 6], 10, 0.2)
    ) == [8, 10]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70)), st.sampled_from([None, 0.0, 0.1]))
def test_windows_cover_each_token_exactly_once(sizes, max_padding):
    windows = fill_windows(sizes, 32, max_padding)
    chunks = (chunk for window in windows for chunk in window)
    token_positions = sorted(
        (item, start + offset)
        for item, start, length in chunks
        for offset in range(length)
    )
    assert token_positions == [
        (item, offset) for item, size in enumerate(sizes) for offset in range(size)
    ]
    assert all(0 < sum(chunk.length for chunk in window) <= 32 for window in windows)
    assert max_padding is None or len(windows) < sum(sizes) * (1 + max_padding) / 32 + 1


def test_edge_case_documents_round_trip_regardless_of_partitioning(spark, path):
    texts = [
        None,
        "",
        " ",
        "日本語 🙂",
        prose(0, 1_100_000),
        *(prose(seed, seed % 40) for seed in range(200)),
    ]
    docs_df = documents(spark, texts).withColumns({"group": lit("x"), "start": lit(1)})
    single_partition_rows, multi_partition_rows = (
        collect_records(
            pack_documents(docs_df.repartition(n), path, 50256, 256, group_rows=64)
        )
        for n in (1, 5)
    )
    assert sorted(map(str, single_partition_rows)) == sorted(
        map(str, multi_partition_rows)
    )
    assert_contiguous_packing(single_partition_rows, 256)
    tokenizer = Tokenizer.from_file(path)
    chunks_by_doc = group_by_key(
        (row["doc_id"], (row["start"], row["token_ids"]))
        for row in single_partition_rows
    )
    for doc_id, text in enumerate(texts):
        *token_ids, eos_id = np.frombuffer(
            b"".join(token_bytes for _, token_bytes in sorted(chunks_by_doc[doc_id])),
            "<u4",
        ).tolist()
        assert (tokenizer.decode(token_ids), eos_id) == (text or "", 50256)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, path):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (None, None)])
    chunks = collect_sorted_tuples(
        pack_documents(docs_df, path, 1), "doc_id", "length", "sequence_id"
    )
    assert chunks == [(None, 1, 0), (1, 2, 0), (1, 2, 0)]
    assert pack_documents(docs_df.limit(0), path, 1).count() == 0


def test_sequences_follow_storage_order_with_position_column(spark, path, tmp_path):
    docs_df = documents(spark, [prose(seed, seed) for seed in range(90)])
    sorted_df = docs_df.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    sorted_df.write.parquet(f"{tmp_path}/docs")
    for df in (
        sorted_df,
        spark.read.parquet(f"{tmp_path}/docs").select("doc_id", "text"),
    ):
        indexed_df = with_stored_position(df, "position")
        assert collect_sorted_tuples(indexed_df, "doc_id", "position") == [
            (n, n) for n in range(90)
        ]
    packed_df = pack_documents(
        indexed_df, path, 1, 128, group_rows=10, position_column="position"
    )
    group_ids = [
        doc_id // 10
        for _, doc_id in collect_sorted_tuples(packed_df, "sequence_id", "doc_id")
    ]
    assert group_ids == sorted(group_ids)


def test_query_packs_each_token_once_with_low_padding(spark, path, sample_folder):
    tokenizer = Tokenizer.from_file(path)
    chunks = collect_records(queries.packed_sequences(spark, sample_folder))
    chunks_by_doc = group_by_key(
        (chunk["doc_id"], chunk)
        for chunk in sorted(chunks, key=lambda chunk: chunk["start"])
    )
    for doc_id, row in sample_rows(sample_folder).items():
        token_ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        doc_offset = 0
        for chunk in chunks_by_doc[doc_id]:
            checksum = zlib.crc32(
                token_ids[doc_offset : doc_offset + chunk["length"]].tobytes()
            )
            assert (chunk["start"], chunk["ids_crc32"], chunk["doc_tokens"]) == (
                doc_offset,
                checksum,
                len(token_ids),
            )
            doc_offset += chunk["length"]
        assert doc_offset == len(token_ids)
    assert np.mean(assert_contiguous_packing(chunks, 2048)) > 0.99 * 2048
