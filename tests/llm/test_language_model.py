import math
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sensorlake.llm import queries
from sensorlake.llm.language_model import (
    FALLBACK_DISCOUNT,
    RESERVED_MASS,
    KatzModel,
    good_turing_discounts,
    train_katz_model,
)
from sensorlake.llm.ngram_tables import pack_cells, unpack_deltas
from sensorlake.sources.workspace import get_shared_folder
from tests.llm.support import WORDS, index_by_id, documents, prose, sample_rows
from tests.support import collect_records, collect_sorted_tuples

END = None


def tokenize_text(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), END]


def generate_zipf_texts(seed, num_texts, vocab_size=150):
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    return [
        " ".join(rng.choices(WORDS[:vocab_size], weights, k=rng.randrange(30)))
        for _ in range(num_texts)
    ]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.successors = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.successors[context[start:]][word] += 1
        histograms = [[0] * 8 for _ in range(order)]
        for context, counts in self.successors.items():
            for count in counts.values():
                histograms[len(context)][min(count, 7)] += 1
        self.taken = [good_turing_discounts(histogram) for histogram in histograms]
        self.unseen_words = max(
            1, histograms[0][1] * (histograms[0][1] - 1) / (2 * histograms[0][2] + 2)
        )

    def events(self, text):
        tokens = [END, *tokenize_text(text)]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, word):
        counts = self.successors.get(context, {})
        if word in counts:
            return (
                counts[word] - self.taken[len(context)][min(counts[word], 7)]
            ) / counts.total()
        backoff_mass = 1 - sum(
            self.probability(context, seen_word) for seen_word in counts
        )
        if not context:
            return backoff_mass / self.unseen_words
        lower_order_mass = 1 - sum(
            self.probability(context[1:], seen_word) for seen_word in counts
        )
        return backoff_mass / lower_order_mass * self.probability(context[1:], word)

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def test_good_turing_total_discount_equals_singleton_count():
    histogram = [0, 1000, 300, 140, 80, 50, 35, 400]
    discounts = good_turing_discounts(histogram)
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.21) / 0.79)
    assert sum(
        histogram[count] * discounts[count] for count in range(6)
    ) == pytest.approx(1000)
    assert good_turing_discounts([0, 0, 3, 0, 0, 0, 0, 1])[2::5] == [
        FALLBACK_DISCOUNT,
        RESERVED_MASS,
    ]


@pytest.mark.parametrize(
    ("order", "shard_keys"), [(1, 10**6), (2, 500), (3, 150), (4, 10**6)]
)
def test_scores_match_reference_model(spark, order, shard_keys):
    train_texts = [
        *generate_zipf_texts(1, 80),
        None,
        "",
        "É é E\te\x0bE e",
        "x" * 99,
        *["same again"] * 9,
    ]
    texts = [
        *train_texts[::3],
        *generate_zipf_texts(2, 20, 300),
        " ".join(generate_zipf_texts(3, 40)),
    ]
    texts += [None, " \n", "same same", "x" * 98 + "y"]
    model = train_katz_model(
        documents(spark, train_texts), order, shard_keys=shard_keys
    )
    reference = ReferenceKatzModel(train_texts, order)
    scores = [
        score
        for _, score in collect_sorted_tuples(
            model.score(documents(spark, texts)), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx([reference.score(text) for text in texts], rel=1e-9)
    for context in list(reference.successors)[:40]:
        in_vocab_mass = sum(
            reference.probability(context, word) for word in reference.successors[()]
        )
        assert in_vocab_mass + reference.unseen_words * reference.probability(
            context, "unseen"
        ) == pytest.approx(1)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (1, None)])
    docs_df = docs_df.withColumns({"score": lit("high"), "block": lit(1), "id": lit(2)})
    model = train_katz_model(docs_df)
    assert collect_sorted_tuples(
        model.score(docs_df), "doc_id", "n_tokens", "n_known"
    ) == [(None, 3, 3), (1, 1, 1), (1, 3, 3), (1, 3, 3)]
    assert model.score(docs_df.limit(0)).count() == 0
    assert set(
        collect_sorted_tuples(
            train_katz_model(docs_df.limit(0)).score(docs_df),
            "n_known",
            "base_score",
            "score",
        )
    ) == {(0, 0, 0)}


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    docs_df = documents(spark, generate_zipf_texts(1, 30))
    model = train_katz_model(docs_df.filter("doc_id < 20"))
    model.save(str(tmp_path))
    assert collect_sorted_tuples(
        KatzModel.load(spark, str(tmp_path)).score(docs_df)
    ) == collect_sorted_tuples(model.score(docs_df))


def test_training_stores_under_ten_bytes_per_ngram_on_disk(spark):
    texts = [prose(seed, 1000) for seed in range(100)]
    shared_folder = Path(get_shared_folder(spark))
    tokenized_docs = [[END, *tokenize_text(text)] for text in texts]
    ngrams = {
        tuple(tokens[i : i + n])
        for tokens in tokenized_docs
        for n in (1, 2, 3)
        for i in range(len(tokens))
    }
    existing_files = set(shared_folder.rglob("*.parquet"))
    train_katz_model(documents(spark, texts), order=3)
    assert sum(
        path.stat().st_size
        for path in set(shared_folder.rglob("*.parquet")) - existing_files
    ) < 10 * len(ngrams)


def test_delta_encoded_keys_round_trip():
    keys = [0, 2**64 - 1, 5, 5, 2**63, 1]
    offsets = [0, 0, 2, 2, 5, 6, 6]
    decoded = unpack_deltas(pack_cells(np.array(keys, np.uint64), np.array(offsets)))
    assert [values.tolist() for values in decoded] == [keys, offsets]


def test_small_model_scores_long_text_without_truncation(spark):
    model = train_katz_model(documents(spark, ["a b a b"]))
    scores = index_by_id(
        model.score(documents(spark, ["a b " * repeats for repeats in (1, 2, 600_001)]))
    )
    score_per_repeat = scores[1]["score"] - scores[0]["score"]
    assert scores[2]["score"] == pytest.approx(
        scores[0]["score"] + 600_000 * score_per_repeat
    )


def test_query_scores_match_reference_trigram_model(spark, tmp_path):
    docs_df = documents(spark, generate_zipf_texts(4, 60))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    train_texts = [
        text
        for _, text in collect_sorted_tuples(
            docs_df.filter(~queries.held_out(1)), "doc_id", "text"
        )
    ]
    reference = ReferenceKatzModel(train_texts, 3)
    expected = {
        doc_id: reference.score(text)
        for doc_id, text in collect_sorted_tuples(docs_df, "doc_id", "text")
    }
    scores = dict(
        collect_sorted_tuples(
            queries.language_model_scores(spark, str(tmp_path)), "doc_id", "score"
        )
    )
    assert scores == pytest.approx(expected, rel=1e-9)


def test_query_returns_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_folder
):
    tokens_by_doc = {
        doc_id: tokenize_text(row["text"])
        for doc_id, row in sample_rows(sample_folder).items()
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total_tokens = train_counts.total()
    rows = collect_records(queries.language_model_scores(spark, sample_folder))
    assert len(rows) == len(tokens_by_doc)
    for row in rows:
        token_counts = [train_counts[token] for token in tokens_by_doc[row["doc_id"]]]
        assert list(row.values())[1:5] == [
            row["doc_id"] in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total_tokens,
        ]
        unigram_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (len(train_counts) + 1)))
            for count in token_counts
        )
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-10)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
