"""Helpers for building small synthetic text corpora."""

import itertools
import random

import pyarrow.parquet as pq

from tests.support import make_df, collect_records

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
WORDS = [
    "".join(syllables)
    for syllables in itertools.product(
        "ka lo mi ne su ta ré vo zi pu".split(), repeat=4
    )
]


def prose(seed, words, vocabulary=WORDS):
    return " ".join(random.Random(seed).choices(vocabulary, k=words))


def documents(spark, texts, partitions=3):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)


def index_by_id(result, key="doc_id"):
    return {row[key]: row for row in collect_records(result)}


def sample_rows(folder, table="documents", key="doc_id"):
    return index_by_id(pq.read_table(f"{folder}/{table}.parquet"), key)
