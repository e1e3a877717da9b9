"""Typed views over the document tables. Index rows are *entries*; attribute rows are *facts*."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.literals import identifier
from tallyhouse.session import has_few_splits, repartition_if_few_splits
from tallyhouse.sources import documents
from tallyhouse.sources.documents import Field, Fields
from tallyhouse.sources.tables import read_table, get_table_path

INDEX = "sec_filings_index"
ATTRIBUTES = "sec_filings_attributes"

# Schema of each table's typed view.
FIELDS = {
    INDEX: {
        "cik": "string",
        "company_name": "string",
        "ein": "bigint",
        "adsh": "string",
        "timestamp_accepted": "timestamp",
        "filed_date": "date",
        "form_type": "string",
        "fiscal_period": "string",
        "fiscal_year": "string",
    },
    ATTRIBUTES: {
        "variable": "string",
        "cik": "string",
        "adsh": "string",
        "measure_description": "string",
        "tag": "string",
        "tag_version": "string",
        "unit_of_measure": "string",
        "value": "string",
        "report": "bigint",
        "statement": "string",
        "period_start_date": "date",
        "period_end_date": "date",
        "covered_qtrs": "bigint",
        "metadata": "json",
    },
}

# JSON path, data type and column name for nested fields in the fact documents.
FACT_DETAILS = (
    ("CIK", "string", "filer"),
    ("METADATA.ProductOrService", "string", "product"),
    ("METADATA.Geography", "string", "geography"),
    ("METADATA.LegalEntity", "string", "legal_entity"),
    ("ORIGIN", "string", "origin"),
    ("ORIGIN.page", "bigint", "origin_page"),
    ("FOOTNOTES[0]", "string", "first_footnote"),
)

# Join key between facts and index entries: filer ID and accession number.
FILING_KEY = ["cik", "adsh"]
# Matches annual and quarterly reports, excluding amendments and notices.
IS_PERIODIC = "form_type IN ('10-K', '10-Q')"


def read_documents(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a document table, repartitioning if needed to parallelise parsing across all cores."""
    return repartition_if_few_splits(read_table(spark, data_dir, table), "doc_id")


def read_typed(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    cik: str | None = None,
) -> DataFrame:
    """Read a document table, parsing and casting only ``columns``, or all columns if empty.

    If ``cik`` is given, return only that filer's documents. Most others are filtered out before
    parsing.
    """
    df = read_table(spark, data_dir, table)
    df = repartition_if_few_splits(
        df if cik is None else documents.prefilter_by_digits(df, cik), "doc_id"
    )
    df = documents.typed(
        df, {name: FIELDS[table][name] for name in columns or FIELDS[table]}
    )
    return df if cik is None else df.filter(col("cik") == cik)


def read_entries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the index entries as typed columns."""
    return read_typed(spark, data_dir, INDEX, columns)


def read_facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the facts as typed columns, with ``metadata`` as a variant."""
    return read_typed(spark, data_dir, ATTRIBUTES, columns)


def create_typed_view(
    spark: SparkSession,
    data_dir: str,
    table: str,
    view: str,
    fields: Fields,
    strict: bool = False,
) -> DataFrame:
    """Create a temporary view over a document table's files and return it as a DataFrame.

    The files are listed on every query, so the view reflects later changes without a refresh.
    """
    df = read_table(spark, data_dir, table)
    hint = "/*+ REPARTITION(doc_id) */" if has_few_splits(df) else ""
    source_sql = f"(SELECT {hint} doc_id, v FROM parquet.{identifier(get_table_path(data_dir, table))})"
    query = documents.build_view_query(df, source_sql, fields, strict)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS {query}")
    return spark.table(view)


def filings_index_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every index document as nine typed columns, through the view ``sec_filings_index_view``."""
    return create_typed_view(spark, data_dir, INDEX, f"{INDEX}_view", FIELDS[INDEX])


def filings_attributes_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact document as thirteen typed columns plus its metadata as compact JSON.

    Also creates ``sec_filings_attributes_view``, in which the metadata remains a variant.
    """
    view_df = create_typed_view(
        spark, data_dir, ATTRIBUTES, f"{ATTRIBUTES}_view", FIELDS[ATTRIBUTES]
    )
    return documents.with_json_text(view_df)


def nested_path_view(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[tuple[str, str, str]] = FACT_DETAILS,
    view: str = "fact_details_view",
) -> DataFrame:
    """Create and return a view of nested fact fields, given as (path, type, name) tuples.

    Defaults to each fact's dimensions, origin and first footnote. Filers send ``METADATA`` as
    either an object or a JSON-encoded string, and paths resolve against both.
    """
    embedded_prefixes = ("METADATA.", "METADATA[")
    fields = [
        Field(path, dtype, name, path.startswith(embedded_prefixes))
        for path, dtype, name in columns
    ]
    return create_typed_view(spark, data_dir, ATTRIBUTES, view, fields)


def filings_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 20
) -> DataFrame:
    """Preview ``num_rows`` arbitrary typed index entries after a load, parsing only those rows."""
    sample = read_table(spark, data_dir, INDEX).select("doc_id", "v").limit(num_rows)
    return documents.typed(sample, FIELDS[INDEX])
