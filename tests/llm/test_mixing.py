from collections import Counter
from fractions import Fraction
from itertools import islice, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, sequence

from sensorlake.llm import mixing, queries
from sensorlake.llm.mixing import damped_weights, mix_sources, to_integer_shares
from tests.support import make_df, collect_sorted_tuples


def corpus(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [(doc_id, None, source) for doc_id, source in enumerate(sources)]
    return make_df(spark, "doc_id BIGINT, text STRING, source STRING", rows)


def assert_proportional_mix(schedule, weights):
    """Assert that each source deviates from its weighted share by less than one block after every slot."""
    block_counts = Counter()
    total_weight = sum(weights.values())
    for num_slots, source in enumerate(schedule, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - Fraction(weight * num_slots, total_weight)) < 1
            for name, weight in weights.items()
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=9))
def test_schedule_stays_proportional_across_repeated_periods(shares):
    schedule = [
        assignment.number
        for assignment in islice(
            mixing.earliest_deadline_first(shares, [0] * len(shares)), sum(shares)
        )
    ]
    assert_proportional_mix(schedule * 2, dict(enumerate(shares)))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.integers(1, 5) | st.integers(1, 300) | st.integers(1, 10**25), min_size=1
    ),
    st.integers(1, 60),
)
def test_resumed_schedule_matches_continuous_schedule(shares, num_slots):
    block_counts = [0] * len(shares)
    continuous_schedule = mixing.earliest_deadline_first(shares, block_counts)
    for _ in range(12):
        assert [
            *islice(mixing.earliest_deadline_first(shares, block_counts), num_slots)
        ] == [*islice(continuous_schedule, num_slots)]
        block_counts = mixing.count_served_after(shares, block_counts, num_slots)


def test_integer_shares_and_damped_weights():
    assert to_integer_shares({"a": 0.5, "b": 0.3, "c": 0.2, "d": 0}) == {
        "a": 5,
        "b": 3,
        "c": 2,
    }
    assert to_integer_shares({"a": 10**9 + 1, "b": 10**9}) == {
        "a": 10**9 + 1,
        "b": 10**9,
    }
    small_sources = {"a": 49, "b": 49, "c": 1, None: 1}
    assert damped_weights({"hot": 400} | small_sources) == {"hot": 200} | small_sources


def test_mixture_is_partition_invariant_and_proportional_until_source_is_exhausted(
    spark,
):
    docs_df = corpus(spark, {"hot": 900, "b": 61, None: 100, "unwanted": 5})
    weights = {"hot": 5, "b": 3, None: 2}
    columns = ("position", "source", "doc_id", "release", "deadline")
    single_partition_rows, multi_partition_rows = (
        collect_sorted_tuples(
            mix_sources(docs_df.repartition(n), weights | {"absent": 9}), *columns
        )
        for n in (1, 7)
    )
    positions, sources, doc_ids, _, _ = zip(*single_partition_rows)
    assert (
        single_partition_rows == multi_partition_rows
        and positions == tuple(range(len(single_partition_rows)))
        and len(set(doc_ids)) == len(doc_ids)
    )
    assert sources.count("b") == 61 and all(
        release <= slot < deadline
        for slot, _, _, release, deadline in single_partition_rows
    )
    assert_proportional_mix(sources, weights)


def test_low_weight_source_gets_proportional_share(spark):
    docs_df = corpus(spark, {"a": 450, "b": 450, "rare": 1, "damped": 99})
    mixed_df = mix_sources(docs_df, {"a": 498, "b": 498, "rare": 1, "damped": 2.5})
    assert collect_sorted_tuples(mixed_df.groupBy("source").count()) == [
        ("a", 450),
        ("b", 450),
        ("damped", 2),
        ("rare", 1),
    ]
    schedule = [
        source for _, source in collect_sorted_tuples(mixed_df, "slot", "source")
    ]
    assert_proportional_mix(schedule, {"a": 996, "b": 996, "rare": 2, "damped": 5})


def test_large_mixture_includes_small_sources_fully_and_proportionally(spark):
    source_sizes = {"hot": 130_000} | {
        f"small{i}": 100 + i * 37 % 800 for i in range(520)
    }
    docs_df = make_df(spark, "source STRING, size INT", [*source_sizes.items()])
    docs_df = docs_df.select(
        "source",
        explode(sequence(lit(1), "size")).alias("doc_id"),
        lit("").alias("text"),
    )
    weights = damped_weights(source_sizes)
    total_weight = sum(weights.values())
    mixed_pdf = mix_sources(docs_df, weights).toArrow().to_pandas().sort_values("slot")
    assert (
        total_weight > 200_000
        and (Counter(weights) - Counter(mixed_pdf["source"])).total() == 0
    )
    assert (
        mixed_pdf["slot"].tolist() == list(range(len(mixed_pdf)))
        and not mixed_pdf.duplicated(["source", "doc_id"]).any()
    )
    for source, source_pdf in mixed_pdf.groupby("source"):
        # A source is furthest above its share just after each of its slots, and furthest below just before one or at the end.
        slots = source_pdf["slot"].to_numpy()
        block_counts = np.arange(len(source_pdf) + 1)
        assert (
            block_counts[1:] * total_weight - weights[source] * (slots + 1)
            < total_weight
        ).all()
        assert (
            weights[source] * np.append(slots, len(mixed_pdf))
            - block_counts * total_weight
            < total_weight
        ).all()


def test_respects_block_size_and_epochs(spark):
    mixed_df = mix_sources(
        corpus(spark, {"large": 200, "small": 10}),
        {"large": 3, "small": 1},
        block_rows=4,
        epochs=3,
    )
    blocks = collect_sorted_tuples(mixed_df.groupBy("slot", "source").count())
    assert_proportional_mix(
        [source for _, source, _ in blocks], {"large": 3, "small": 1}
    )
    assert sorted(row_count for _, _, row_count in blocks)[:2] == [2, 4]
    assert collect_sorted_tuples(
        mixed_df.where("source = 'small'"), "doc_id", "epoch"
    ) == list(product(range(200, 210), range(3)))


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = corpus(spark, {"a": 3, "b": 3}).withColumn(
        "doc_id", lit(None).cast("bigint")
    )
    docs_df = docs_df.withColumns(
        {name: lit("x") for name in ("key", "_index", "slot", "count")}
    )
    mixed_rows = collect_sorted_tuples(
        mix_sources(docs_df, {"a": 1, "b": 1}),
        "slot",
        "source",
        "key",
        "_index",
        "count",
    )
    assert mixed_rows == [(slot, "ab"[slot % 2], "x", "x", "x") for slot in range(6)]
    assert (
        mix_sources(docs_df.limit(0), {"a": 1}).count()
        == mix_sources(docs_df, {}).count()
        == 0
    )
    with pytest.raises(ValueError):
        mix_sources(docs_df, {"a": -1})


def test_query_interleaves_sample_sources(spark, sample_folder):
    sources = [
        source
        for _, source in collect_sorted_tuples(
            queries.source_mixture(spark, sample_folder), "position", "source"
        )
    ]
    assert len(sources) == 1000
    assert_proportional_mix(sources, Counter(sources))
