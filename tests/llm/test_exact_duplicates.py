import re

import duckdb
import pytest
from pyspark.sql.functions import length, lit, md5

from sensorlake.llm import queries, queries_sql
from sensorlake.llm.exact_duplicates import fold_ascii_case, mark_exact_duplicates
from tests.llm.support import documents, prose
from tests.support import evaluate_expression, physical_plan, collect_sorted_tuples

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_case_folding_lowercases_only_ascii_letters(spark):
    texts = ["AZ@[az", "ÉÀ İ ẞ AZ", None]
    assert evaluate_expression(spark, "STRING", texts, fold_ascii_case) == [
        "az@[az",
        "ÉÀ İ ẞ az",
        "",
    ]


@pytest.mark.parametrize(
    "digest", [md5, lambda text: length(text) % 2], ids=["md5", "colliding"]
)
def test_compares_bytes_regardless_of_hash_collisions(spark, digest):
    long_text = prose(1, 200_000)
    docs = documents(
        spark,
        [
            "a",
            "b",
            "a",
            None,
            "",
            " ",
            "A",
            long_text + "x",
            long_text + "y",
            long_text + "x",
        ],
    )
    assert collect_sorted_tuples(
        mark_exact_duplicates(docs, digest=digest), *DEDUP_COLUMNS
    ) == [
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, (keep_id, size) in enumerate(
            zip([0, 1, 0, 3, 3, 5, 6, 7, 8, 7], [2, 1, 2, 2, 2, 1, 1, 2, 1, 2])
        )
    ]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark,
        [(2, "a"), (2, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c")],
    )
    assert collect_sorted_tuples(
        mark_exact_duplicates(docs, keep="largest").where("kept"),
        "text",
        *DEDUP_COLUMNS,
    ) == [
        ("a", 2, 2, 4, True),
        ("b", None, None, 2, True),
        ("c", 2, 2, 1, True),
    ]


def test_counts_all_rows_in_skewed_group(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 2, 'hot', string(id)) AS text"
    )
    assert collect_sorted_tuples(
        mark_exact_duplicates(docs)
        .where("text = 'hot'")
        .groupBy(*DEDUP_COLUMNS[1:])
        .count()
    ) == [
        (2, 3000, False, 2999),
        (2, 3000, True, 1),
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = documents(spark, ["a", "a"]).withColumns(
        {name: lit(7) for name in ("key", "_KEY", "content", "kept")}
    )
    assert collect_sorted_tuples(
        mark_exact_duplicates(docs), "key", "_KEY", "content", "kept"
    ) == [(7, 7, 7, False), (7, 7, 7, True)]
    assert mark_exact_duplicates(docs.limit(0)).count() == 0


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, sample_folder):
    result = queries.exact_copies(spark, sample_folder)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
            "documents"
        )
        assert collect_sorted_tuples(result) == sorted(
            connection.sql(queries_sql.EXACT_COPIES).fetchall()
        )
    assert not re.search("Python|Pandas|Arrow|RDD", physical_plan(result))
    assert "ReusedExchange" in physical_plan(result)
