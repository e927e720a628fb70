from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from sensorlake.llm.frames import stage
from sensorlake.llm.queries import read_table
from tests.llm.support import prose
from tests.support import collect_sorted_tuples, write_table

CORPUS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
LABELS_SCHEMA = "doc_id BIGINT, quality INT"

pytestmark = pytest.mark.usefixtures("tokenizer_folder")


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")}


def iter_stage_outputs(spark, docs_df, folder):
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, str(folder)))
        yield docs_df


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 120) for doc_id in range(90)}
    # Synthetic low-quality documents and duplicates.
    low_quality_texts = {
        doc_id: prose(doc_id, 80).upper().replace(" ", "!! ")
        for doc_id in range(100, 130)
    }
    exact_duplicates = {200: clean_texts[1], 201: clean_texts[2].capitalize()}
    near_duplicates = {300: f"{clean_texts[3]} more", 301: f"first {clean_texts[4]}"}
    texts = clean_texts | low_quality_texts | exact_duplicates | near_duplicates
    rows = [
        (doc_id, text, "en", ["a", "b", *["hot"] * 4][doc_id % 6], len(text))
        for doc_id, text in texts.items()
    ]
    write_table(tmp_path / "documents.parquet", CORPUS_SCHEMA, rows)
    write_table(
        tmp_path / "labels.parquet",
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < 100)) for doc_id in range(0, 130, 2)],
    )
    docs_df = read_table(spark, tmp_path, "documents")

    *stage_dfs, packed_df = iter_stage_outputs(spark, docs_df, tmp_path)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert [collect_doc_ids(df) for df in stage_dfs[:3]] == [
        texts.keys() - low_quality_texts.keys(),
        {*clean_texts, *near_duplicates},
        set(clean_texts),
    ]
    # The weights are 15, 15 and 42. The hot source gets two extra slots before an exhausted small source is scheduled.
    assert Counter(collect_sorted_tuples(stage_dfs[3], "source")) == {
        ("a",): 15,
        ("b",): 15,
        ("hot",): 44,
    }
    assert collect_doc_ids(packed_df) == collect_doc_ids(stage_dfs[3])
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_tuples(packed_df)


def test_handles_nulls_duplicate_rows_and_column_collisions(spark, tmp_path):
    rows = [(1, "a", None, None, None)] * 2
    rows += [
        (None, prose(1, 100_000), "en", "x", 1),
        (2, None, "en", "y", 0),
        (3, "", "", "y", 0),
    ]
    write_table(tmp_path / "documents.parquet", CORPUS_SCHEMA, rows)
    write_table(tmp_path / "labels.parquet", LABELS_SCHEMA, [])
    extra_columns = ("score", "kept", "class_id", "position", "slot", "carried_0")
    docs_df = read_table(spark, tmp_path, "documents").withColumns(
        {name: lit(name) for name in extra_columns}
    )
    *stage_dfs, packed_df = iter_stage_outputs(spark, docs_df, tmp_path)
    assert [collect_sorted_tuples(df, *extra_columns) for df in stage_dfs] == [
        [extra_columns] * count for count in (5, 3, 3, 3)
    ]
    assert collect_doc_ids(packed_df) == {None, 1, 2}


def test_stages_can_be_chained_without_materialization(spark, small_folder):
    docs_df = read_table(spark, small_folder, "documents")
    mixed_df = corpus_pipeline.mix_to_target_weights(spark, docs_df, small_folder)
    assert collect_doc_ids(
        corpus_pipeline.pack_in_order(spark, mixed_df, small_folder)
    ) == collect_doc_ids(docs_df)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", CORPUS_SCHEMA, [])
    write_table(tmp_path / "labels.parquet", LABELS_SCHEMA, [(1, 1)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
