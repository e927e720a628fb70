"""A distributed n-gram language model with Good-Turing discounting and backoff (Katz, 1987).

    P(word | context) = discounted count(context, word) / count(context)      if that n-gram was seen,
                        backoff(context) * P(word | shorter context)          otherwise.

Each backoff weight normalizes its context's probabilities to sum to one. N-grams are never pruned.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
)

from sensorlake.llm.arrays import sizes_to_offsets, distinct, run_sums, unpack_binary
from sensorlake.llm.frames import WIDE_ROW_OPTIONS, StagedPartitions, stage
from sensorlake.llm.ngram_tables import (
    COUNTS_TYPE,
    MAX_ORDER,
    NO_NGRAM,
    RANK_BITS,
    Sharding,
    pack_cells,
    group_by_shard,
    column,
    index_distinct_ngrams,
    iter_blocks,
    run_in_waves,
    ngram_orders,
    block_partition_id,
    build_shard_requests,
    partitions_by_round,
    signed,
    text_offsets,
    stage_token_blocks,
    unpack_deltas,
    map_blocks_with_responses,
)
from sensorlake.sources.folders import Folder
from sensorlake.sources.workspace import temporary_folder

MAX_DISCOUNTED_COUNT = 5
# Subtracted from higher counts, so a context with only frequent successors still reserves mass for unseen ones.
RESERVED_MASS = 0.05
# Subtracted from a low count when the counts of counts are too irregular for a Good-Turing estimate.
FALLBACK_DISCOUNT = 0.5

_SETTINGS_FILE = "model.json"
_HISTOGRAM_BINS = MAX_DISCOUNTED_COUNT + 3
_RANK_MASK = (1 << RANK_BITS) - 1
_MODEL_PARTITION = -1
_RESPONSE_SCHEMA = f"shard BIGINT, block BIGINT, count {COUNTS_TYPE}, slot BINARY"
_SHARD_COUNTS_SCHEMA = (
    f"{_RESPONSE_SCHEMA}, elected BINARY, key BINARY, histogram ARRAY<BIGINT>"
)
_MASS_SCHEMA = "shard BIGINT, slot BINARY, mass BINARY, shorter_mass BINARY"


@dataclass(frozen=True)
class Discounts:
    """Smoothing parameters derived from the training token count and the n-gram counts of counts.

    ``taken[n - 1, r]`` is the discount for an n-gram with count ``r``; the last entry applies to all higher counts.
    The discounted unigram mass is split evenly across ``unseen_words`` words, estimated following Chao (1984).
    """

    tokens: int
    words: int
    taken: np.ndarray
    unseen_words: float
    unseen_probability: float

    @classmethod
    def estimate(cls, num_tokens: int, histograms: np.ndarray) -> Discounts:
        discounts = np.array(
            [good_turing_discounts(histogram.tolist()) for histogram in histograms]
        )
        unigram_hist = histograms[0]
        num_unseen = max(
            1.0,
            float(unigram_hist[1])
            * (unigram_hist[1] - 1)
            / (2 * (unigram_hist[2] + 1)),
        )
        return cls(
            num_tokens,
            int(unigram_hist.sum()),
            discounts,
            num_unseen,
            (
                unigram_hist @ discounts[0] / num_tokens / num_unseen
                if num_tokens
                else 1.0
            ),
        )

    def seen_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return discounted count / context count, given the per-order counts of the n-grams ending at each token."""
        probabilities = np.empty(counts.shape)
        for context_length, ngram_counts in enumerate(counts):
            context_counts = (
                np.roll(counts[context_length - 1], 1)
                if context_length
                else self.tokens
            )
            probabilities[context_length] = (
                ngram_counts
                - self.taken[context_length].take(ngram_counts, mode="clip")
            ) / np.maximum(context_counts, 1)
        return probabilities


def good_turing_discounts(histogram: Sequence[int]) -> list[float]:
    """Return the amount to subtract from each count under Katz's Good-Turing estimate, given the counts of counts."""
    discounts = [
        0.0,
        *[FALLBACK_DISCOUNT] * MAX_DISCOUNTED_COUNT,
        RESERVED_MASS,
        RESERVED_MASS,
    ]
    cutoff_ratio = (
        (MAX_DISCOUNTED_COUNT + 1) * histogram[MAX_DISCOUNTED_COUNT + 1] / histogram[1]
        if histogram[1]
        else 1
    )
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if cutoff_ratio < 1 and histogram[count]:
            ratio = (
                (count + 1) * histogram[count + 1] / (count * histogram[count])
                - cutoff_ratio
            ) / (1 - cutoff_ratio)
            if 0 < ratio < 1:
                discounts[count] = count * (1 - ratio)
    return discounts


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored in two distributed tables, each with one row per shard.

    ``counts`` holds sorted n-gram keys and their counts; ``backoffs`` holds backoff weights indexed by context rank.
    """

    sharding: Sharding
    discounts: Discounts
    counts: DataFrame
    backoffs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        sharding, discounts = json.loads(Folder(spark, path).read_text(_SETTINGS_FILE))
        tables = [
            spark.read.parquet(f"{path}/{name}") for name in ("counts", "backoffs")
        ]
        if "key" in tables[1].columns:
            raise ValueError(
                f"the model at {path} has an earlier layout and must be trained again"
            )
        return cls(
            Sharding(**sharding),
            Discounts(**discounts | {"taken": np.array(discounts["taken"])}),
            *tables,
        )

    def save(self, path: str) -> None:
        """Save the model to a new folder for use after the application exits. The settings file is written last."""
        self.counts.write.options(**WIDE_ROW_OPTIONS).parquet(f"{path}/counts")
        self.backoffs.write.options(**WIDE_ROW_OPTIONS).parquet(f"{path}/backoffs")
        settings = json.dumps(
            [asdict(self.sharding), asdict(self.discounts)], default=np.ndarray.tolist
        )
        Folder(self.counts.sparkSession, path).publish_text(_SETTINGS_FILE, settings)

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each input row.

        ``score`` uses this model, and ``base_score`` uses a unigram baseline with add-0.5 smoothing.
        A null text has only an end-of-text token. Duplicate rows and null ids each produce a row, other columns are
        ignored, and empty input returns no rows. A model trained on no text scores 0. Each text must fit in memory.
        """
        sharding = self.sharding
        discounts = self.discounts
        spark = docs.sparkSession
        id_type = docs.select(id_column).schema[0].dataType.simpleString()
        score_schema = f"doc_id {id_type}, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
        partial_schema = f"block BIGINT, texts ARRAY<STRUCT<{score_schema}>>, slot BINARY, uses BINARY, bounds BINARY"

        def stage_partial_scores(partition_ids: range) -> DataFrame:
            round_blocks = blocks.read(partition_ids)
            with temporary_folder(spark) as scratch_folder:
                counts = self._ask(
                    self.counts,
                    lambda wave: build_shard_requests(
                        sharding, round_blocks, wave
                    ).drop("uses"),
                    lambda requests, shard: _lookup_counts(
                        requests, shard, sharding.order
                    ),
                    _RESPONSE_SCHEMA,
                    num_salts,
                    scratch_folder,
                )
                df = map_blocks_with_responses(
                    round_blocks,
                    counts,
                    lambda block, responses: _compute_partial_scores(
                        block, responses, discounts
                    ),
                    partial_schema,
                )
                df = stage(df, folder)
            blocks.free(partition_ids)
            return df

        with temporary_folder(spark) as folder:
            blocks, num_tokens = stage_token_blocks(
                docs, id_column, text_column, folder
            )
            # Salt the shard key (the "lane" column) to split requests when the corpus far exceeds the training data.
            num_salts = num_tokens // (2 * max(discounts.tokens, 1 << 19)) + 1
            # Processing half the blocks at a time uses less disk but scans the counts twice, so small corpora skip it.
            num_rounds = (
                2 if sharding.waves > 1 and 2 * num_tokens > discounts.tokens else 1
            )
            partial_scores = reduce(
                DataFrame.union,
                map(stage_partial_scores, partitions_by_round(num_rounds)),
            )
            weights = self._ask(
                self.backoffs,
                lambda wave: _build_backoff_requests(sharding, partial_scores, wave),
                _lookup_backoff_weights,
                "shard BIGINT, block BIGINT, backoff BINARY",
                num_salts,
                folder,
            )
            return stage(
                map_blocks_with_responses(
                    partial_scores, weights, _compute_final_scores, score_schema
                )
            )

    def _ask(
        self,
        table: DataFrame,
        questions: Callable[[int], DataFrame],
        lookup_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        num_salts: int,
        folder: str,
    ) -> DataFrame:
        """Cogroup each wave's lookup requests with the shards of a model table and return the responses."""

        def lookup_wave(wave: int) -> DataFrame:
            requests = questions(wave).withColumn(
                "lane", pmod(F.hash("block"), lit(num_salts))
            )
            shards = table.filter(col("wave") == wave)
            shards = shards.withColumn(
                "lane", explode(sequence(lit(0), lit(num_salts - 1)))
            )
            return (
                requests.groupBy("shard", "lane")
                .cogroup(shards.groupBy("shard", "lane"))
                .applyInArrow(lookup_fn, schema)
            )

        return run_in_waves(self.sharding, lookup_wave, folder)


def train_katz_model(
    docs: DataFrame,
    order: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_keys: int = 2_000_000,
) -> KatzModel:
    """Count all n-grams of up to ``order`` tokens and compute the backoff weight of every context.

    Each shard receives requests for at most about ``shard_keys`` keys. A null text counts as an end-of-text token,
    and duplicate rows are counted each time. N-grams are identified by a 61-bit hash.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")

    def count_wave(wave: int) -> StagedPartitions:
        requests = build_shard_requests(
            sharding, blocks.read(*partitions_by_round(1)), wave
        )
        df = requests.groupBy("shard").applyInArrow(
            lambda shard_requests: _count_shard(shard_requests, order),
            _SHARD_COUNTS_SCHEMA,
        )
        partition_id = coalesce(block_partition_id(), lit(_MODEL_PARTITION))
        return StagedPartitions(
            df.withColumns({"wave": lit(wave), "part": partition_id})
        )

    def sum_masses(partition_ids: range) -> StagedPartitions:
        responses = _read_partitions(staged_counts, partition_ids).select(
            "shard", "block", "count", "slot", "elected"
        )
        round_blocks = blocks.read(partition_ids).drop("ids")
        df = map_blocks_with_responses(
            round_blocks,
            responses,
            lambda block, block_responses: _compute_seen_masses(
                block, block_responses, discounts
            ),
            _MASS_SCHEMA,
        )
        staged_masses = StagedPartitions(
            df.withColumn("part", (col("shard") % sharding.waves).cast("int")), folder
        )
        _free_partitions([blocks, *staged_counts], partition_ids)
        return staged_masses

    def compute_backoffs(wave: int) -> DataFrame:
        df = (
            _read_partitions(masses, [wave])
            .groupBy("shard")
            .applyInArrow(_compute_backoff_weights, "shard BIGINT, backoff BINARY")
        )
        weights = stage(df.withColumn("wave", lit(wave)))
        _free_partitions(masses, [wave])
        return weights

    with temporary_folder(docs.sparkSession) as folder:
        blocks, num_tokens = stage_token_blocks(docs, id_column, text_column, folder)
        sharding = Sharding(order, num_tokens * order // shard_keys + 1)
        staged_counts = [count_wave(wave) for wave in range(sharding.waves)]
        counts = _read_partitions(staged_counts, [_MODEL_PARTITION])
        histograms = np.zeros((order + 1) * _HISTOGRAM_BINS, np.int64)
        for bin_index, num_ngrams in (
            counts.select(posexplode("histogram")).groupBy("pos").sum("col").collect()
        ):
            histograms[bin_index] = num_ngrams
        discounts = Discounts.estimate(
            num_tokens, histograms.reshape(-1, _HISTOGRAM_BINS)[1:]
        )
        masses = [
            sum_masses(partition_ids)
            for partition_ids in partitions_by_round(sharding.waves)
        ]
        backoffs = reduce(DataFrame.union, map(compute_backoffs, range(sharding.waves)))
    return KatzModel(
        sharding, discounts, counts.select("shard", "key", "count", "wave"), backoffs
    )


def _read_partitions(
    tables: Sequence[StagedPartitions], partition_ids: Sequence[int]
) -> DataFrame:
    return reduce(DataFrame.union, (table.read(partition_ids) for table in tables))


def _free_partitions(
    tables: Sequence[StagedPartitions], partition_ids: Sequence[int]
) -> None:
    for table in tables:
        table.free(partition_ids)


def _count_shard(questions: pa.Table, order: int) -> pa.Table:
    """Return one row of shard counts plus one response per block. One block is elected as each n-gram's owner."""
    keys, offsets = unpack_deltas(questions["key"])
    unique_indices, inverse = distinct(keys)
    counts = np.bincount(inverse, column(questions, "uses")).astype(np.int64)
    is_elected = np.zeros(len(keys), bool)
    known_keys, is_elected[unique_indices] = keys[unique_indices], True
    histogram = np.bincount(
        ngram_orders(known_keys) * _HISTOGRAM_BINS
        + np.minimum(counts, _HISTOGRAM_BINS - 1)
    )
    model_row = {
        "key": pack_cells(known_keys),
        "count": pack_cells(counts),
        "histogram": [histogram],
    }
    responses = {
        "count": pack_cells(counts[inverse], offsets),
        "slot": _build_context_slots(
            questions, keys, offsets, known_keys, inverse, order
        ),
        "elected": pack_cells(is_elected, offsets),
    }
    tables = [
        pa.table({"shard": questions["shard"][:1], **model_row}),
        _build_response_table(questions, responses),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _lookup_counts(questions: pa.Table, shard: pa.Table, order: int) -> pa.Table:
    """Return the counts of each block's requested n-grams, and the slots of those that can be contexts."""
    keys, offsets = unpack_deltas(questions["key"])
    known_keys = column(shard, "key")
    key_indices = np.searchsorted(known_keys, keys)
    counts = np.append(column(shard, "count"), 0)[key_indices]
    counts *= np.append(known_keys, np.uint64(NO_NGRAM))[key_indices] == keys
    slots = _build_context_slots(
        questions, keys, offsets, known_keys, key_indices, order
    )
    return _build_response_table(
        questions, {"count": pack_cells(counts, offsets), "slot": slots}
    )


def _build_context_slots(
    questions: pa.Table,
    keys: np.ndarray,
    offsets: np.ndarray,
    known_keys: np.ndarray,
    key_indices: np.ndarray,
    order: int,
) -> pa.Array:
    """Build slots for keys below ``order`` from their indices in ``known_keys``. Unknown keys get arbitrary slots."""
    context_indices = np.flatnonzero(ngram_orders(keys) < order)
    ranks = sizes_to_offsets(ngram_orders(known_keys) < order)[
        key_indices[context_indices]
    ]
    slots = (questions["shard"].to_numpy()[:1] << RANK_BITS) | ranks
    return pack_cells(slots.view(np.uint64), np.searchsorted(context_indices, offsets))


def _slot_ranks(slots: np.ndarray) -> np.ndarray:
    return (slots & _RANK_MASK).view(np.int64)


def _build_response_table(
    questions: pa.Table, answers: dict[str, pa.Array]
) -> pa.Table:
    return pa.table(
        {"shard": questions["shard"], "block": questions["block"], **answers}
    )


def _get_context_slots(
    answers: pa.Table, is_context: np.ndarray, context_ids: np.ndarray
) -> np.ndarray:
    """Return the slots of the given contexts, identified by their indices among a block's distinct keys."""
    return column(answers, "slot")[sizes_to_offsets(is_context)[context_ids]]


def _compute_seen_masses(
    block: pa.Table, answers: pa.Table, discounts: Discounts
) -> pa.Table:
    """Sum the probabilities of the n-grams this block owns by context, at their own order and one order lower."""
    order = len(discounts.taken)
    ngram_ids, orders, positions = index_distinct_ngrams(block, order)
    probabilities = discounts.seen_probabilities(
        column(answers, "count")[ngram_ids]
    ).ravel()
    is_elected = np.zeros(ngram_ids[1:].size, bool)
    is_elected[positions.compress(column(answers, "elected") & (orders > 1))] = True
    lower_order_indices = np.flatnonzero(is_elected)
    num_tokens = ngram_ids.shape[1]
    context_ids, inverse = _unique_with_inverse(
        np.roll(ngram_ids[:-1], 1, axis=1).ravel()[lower_order_indices], len(positions)
    )
    mass, lower_order_mass = (
        np.bincount(inverse, probabilities[indices]).astype(float)
        for indices in (lower_order_indices + num_tokens, lower_order_indices)
    )
    slots = _get_context_slots(answers, orders < order, context_ids)
    return pa.table(
        group_by_shard(
            slots >> RANK_BITS, slot=slots, mass=mass, shorter_mass=lower_order_mass
        )
    )


def _unique_with_inverse(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices for integers in ``[0, upper_bound)``."""
    is_present = np.zeros(upper_bound, bool)
    is_present[values] = True
    return np.flatnonzero(is_present), sizes_to_offsets(is_present)[values]


def _compute_backoff_weights(masses: pa.Table) -> pa.Table:
    ranks = _slot_ranks(column(masses, "slot"))
    seen_masses = (
        np.bincount(ranks, column(masses, name)) for name in ("mass", "shorter_mass")
    )
    unseen_mass, lower_order_unseen_mass = (
        np.maximum(1 - mass, np.finfo(float).eps) for mass in seen_masses
    )
    return pa.table(
        {
            "shard": masses["shard"][:1],
            "backoff": pack_cells(unseen_mass / lower_order_unseen_mass),
        }
    )


def _compute_partial_scores(
    block: pa.Table, answers: pa.Table, discounts: Discounts
) -> pa.Table:
    """Return one row with text scores from each token's longest seen n-gram and the contexts needing backoff weights.

    Text ``t`` backs off from the contexts ``slot[uses[bounds[t]:bounds[t + 1]]]``.
    """
    order = len(discounts.taken)
    offsets = text_offsets(block)
    ngram_ids, orders, _ = index_distinct_ngrams(block, order)
    counts = (column(answers, "count") * (orders != NO_NGRAM))[ngram_ids]
    is_seen = counts > 0
    probabilities = discounts.unseen_probability
    for is_seen_at_order, order_probabilities in zip(
        is_seen, discounts.seen_probabilities(counts)
    ):
        probabilities = np.where(is_seen_at_order, order_probabilities, probabilities)
    needs_backoff = ~np.logical_or.accumulate(is_seen[:0:-1])[::-1] & np.roll(
        is_seen[:-1], 1, axis=1
    )
    token_indices, order_indices = np.nonzero(needs_backoff.T)
    context_ids, inverse = _unique_with_inverse(
        ngram_ids[order_indices, token_indices - 1], len(orders)
    )
    base_probabilities = (counts[0] + 0.5) / (
        discounts.tokens + 0.5 * (discounts.words + 1)
    )
    text_scores = pa.record_batch(
        {
            "doc_id": block["ids"][0].values,
            "n_tokens": np.diff(offsets),
            "n_known": run_sums(is_seen[0], offsets, np.int64),
            "base_score": run_sums(np.log10(base_probabilities), offsets),
            "score": run_sums(np.log10(probabilities), offsets),
        }
    )
    return pa.table(
        {
            "block": block["block"],
            "texts": pa.ListArray.from_arrays(
                [0, len(text_scores)], text_scores.to_struct_array()
            ),
            "slot": pack_cells(
                _get_context_slots(answers, orders < order, context_ids)
            ),
            "uses": [inverse.astype(np.int32).tobytes()],
            "bounds": [np.searchsorted(token_indices, offsets).tobytes()],
        }
    )


def _build_backoff_requests(
    sharding: Sharding, partial_scores: DataFrame, wave: int
) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            slots = column(block, "slot")
            slots = slots[sharding.wave_of(slots >> RANK_BITS) == wave]
            yield signed(group_by_shard(slots >> RANK_BITS, slot=slots), block)

    return partial_scores.select("block", "slot").mapInArrow(
        build_requests, "shard BIGINT, slot BINARY, block BIGINT"
    )


def _lookup_backoff_weights(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Return the requested slots' weights. A context with no successors has weight 1; its rank may be out of range."""
    slots, offsets = unpack_deltas(questions["slot"])
    weights = np.append(column(shard, "backoff"), 1.0).take(
        _slot_ranks(slots), mode="clip"
    )
    return _build_response_table(questions, {"backoff": pack_cells(weights, offsets)})


def _compute_final_scores(draft: pa.Table, answers: pa.Table) -> pa.Table:
    text_scores = pa.Table.from_struct_array(draft["texts"][0].values)
    log_weights = np.log10(column(answers, "backoff"))[
        unpack_binary(draft["uses"], np.int32)[0]
    ]
    score = text_scores["score"].to_numpy() + run_sums(
        log_weights, unpack_binary(draft["bounds"], np.int64)[0]
    )
    return text_scores.drop_columns("score").append_column("score", pa.array(score))
