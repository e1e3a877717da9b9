"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.llm.starter.prose import ProseGenerator
from tallyhouse.llm.tables import SCHEMAS
from tests.helpers import data_dir, create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  words",
    "two\nWORDS",
    "Ünï çödé 😀 抹茶\xa0İ\u2003x\x85y\x1cz\0",
    "a <|endoftext|> ▁b  'll #*$%&|<>",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "spam " * 30,
]
LONG_TEXT = ProseGenerator(1).sentences(6000)

# Column names the operators use internally.
CONFLICTING_COLUMNS = (
    "_band _counts _own _place cell component copies fingerprint good id ids kept n_words place"
    " queue row score size spans stratum target weight"
).split()


def create_corpus(
    spark: SparkSession, texts: Iterable[str | None], sources=("web",), langs=("en",)
):
    """Create documents with IDs starting at 0, assigning sources and languages round-robin."""
    rows = [
        (i, text, langs[i % len(langs)], sources[i % len(sources)], len(text or ""))
        for i, text in enumerate(texts)
    ]
    return create_df(spark, SCHEMAS["documents"], rows)


def create_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Create a corpus with edge-case and long texts, duplicates, nulls and conflicting columns."""
    docs_df = create_corpus(
        spark, [*EDGE_CASE_TEXTS, LONG_TEXT], ("web", None, ""), ("en", None)
    )
    null_df = create_df(spark, SCHEMAS["documents"], [(None,) * 5])
    return with_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id IN (3, 6)")).union(null_df)
    )


def with_conflicting_columns(
    df: DataFrame, columns: Iterable[str] = CONFLICTING_COLUMNS
) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in columns})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def supplied(table: str, column: str, scale_factor: str = "sf0.01") -> list:
    return pq.read_table(Path(data_dir(scale_factor), f"{table}.parquet"))[
        column
    ].to_pylist()
