import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from sensorlake.llm import queries
from sensorlake.llm.language_id import corrected_hit_rates, train_language_filters
from tests.llm.support import index_by_id, documents, sample_rows
from tests.support import make_df, collect_sorted_tuples

ALPHABETS = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx", "абв", "日本語"]


def sample(alphabet, seed, num_words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(num_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (alphabet, sample(alphabet, seed))
        for alphabet in ALPHABETS
        for seed in range(20)
    ]
    rows += [(None, "zzz"), ("abc", None), ("abc", sample("def", 0, 30))]
    return make_df(spark, "lang STRING, text STRING", rows)


def test_supports_more_than_eight_languages(spark, labelled):
    texts = [sample(alphabet, 99).upper() for alphabet in ALPHABETS]
    texts += [
        f"{sample('abc', 1, 3000)} {sample('def', 1, 200_000)}",
        "zzz",
        None,
        "",
        "12 -- 3!",
    ]
    docs_df = documents(spark, texts).withColumns(
        {"lang": lit("abc"), "score": lit("x"), "_language": lit(1)}
    )
    _, languages, scores = zip(
        *collect_sorted_tuples(
            train_language_filters(labelled).identify(docs_df),
            "doc_id",
            "lang_pred",
            "score",
        )
    )
    assert languages == (*ALPHABETS, "def", "日本語", "und", "und", "und")
    assert min(scores[:11]) > 0.9 and scores[11:] == (0, 0, 0, 0)


def test_corrects_for_false_positives_in_undersized_filter(labelled):
    filters = train_language_filters(labelled, filter_bits=10)
    unseen_texts = pa.array([sample("αβγδεζηθικλμνξοπ", 0, 20_000)])
    fp_rates = filters.false_positive_rates()
    assert (
        corrected_hit_rates(unseen_texts, filters.masks, 0 * fp_rates) > 0.25
    ).sum() >= 8
    assert corrected_hit_rates(unseen_texts, filters.masks, fp_rates).max() < 0.12


def test_identifies_language_from_word_seen_once_in_large_corpus(spark):
    rows = [
        ("larger", sample("abc", 0, 60_000)),
        ("smaller", sample("def", 0, 50_000) + " quizzy"),
    ]
    filters = train_language_filters(make_df(spark, "lang STRING, text STRING", rows))
    assert collect_sorted_tuples(
        filters.identify(documents(spark, ["quizzy"])), "lang_pred", "score"
    ) == [("smaller", 1)]


def test_filter_size_scales_with_distinct_ngram_count(spark):
    text = sample(string.ascii_lowercase, 0, 200_000)
    filters = train_language_filters(
        make_df(spark, "lang STRING, text STRING", [("varied", text)])
    )
    fp_rates = filters.false_positive_rates()
    assert len(filters.masks) > 1 << 20 and fp_rates.max() < 0.04
    assert corrected_hit_rates(pa.array([text]), filters.masks, fp_rates).tolist() == [
        [1]
    ]


def test_handles_empty_input(spark, labelled):
    filters = train_language_filters(labelled.limit(0))
    docs_df = documents(spark, [(1, "abc"), (1, "abc")])
    assert (
        collect_sorted_tuples(filters.identify(docs_df), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert filters.identify(docs_df.limit(0)).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, sample_folder):
    predictions = index_by_id(queries.document_languages(spark, sample_folder))
    docs_by_id = sample_rows(sample_folder)
    assert predictions.keys() == docs_by_id.keys() and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )
    held_out_rows = (row for row in predictions.values() if row["held_out"])
    assert (
        np.mean(
            [
                row["lang_pred"] == docs_by_id[row["doc_id"]]["lang"]
                for row in held_out_rows
            ]
        )
        >= 0.98
    )
