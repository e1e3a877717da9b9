"""Data quality reports that profile the raw JSON documents and check the typed views' casts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions import dates, variant
from tallyhouse.functions.literals import identifier, literal
from tallyhouse.operators.joins import labelled_union
from tallyhouse.plans.filings.views import (
    ATTRIBUTES,
    FIELDS,
    INDEX,
    read_documents,
    read_facts,
)
from tallyhouse.sources.documents import (
    parse_json_columns,
    cast_fails_sql,
    typed,
    with_raw_fields,
)
from tallyhouse.warehouse.tables import Warehouse

SOURCES = {"index": INDEX, "attributes": ATTRIBUTES}


def profile_keys(documents: DataFrame) -> DataFrame:
    """Count documents by top-level key and JSON type, with their first and last arrival times.

    Non-object documents are counted under the type 'not_object'. Documents are pre-aggregated
    by schema, so only one sample per schema is exploded.
    """
    schema_stats = (
        parse_json_columns(documents)
        .groupBy(expr("schema_of_variant(v) AS shape"))
        .agg(
            expr("first(v) AS example"),
            expr("count(*) AS documents"),
            expr("min(received_at) AS first_seen"),
            expr("max(received_at) AS last_seen"),
        )
    )
    exploded_fields = (
        schema_stats.selectExpr("*", f"{variant.members('example')} AS members")
        .filter("members IS NULL OR cardinality(members) > 0")
        .selectExpr("*", "explode_outer(members) AS (field_name, value)")
    )
    json_type = expr(
        f"coalesce({variant.json_type('value')}, 'not_object') AS json_type"
    )
    return exploded_fields.groupBy("field_name", json_type).agg(
        expr("sum(documents) AS document_count"),
        expr(f"try_divide(sum(documents), {documents.count()}L) AS share"),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    )


def find_cast_failures(documents: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return ``(doc_id, column_name, raw_text)`` for each value a view silently casts to null.

    A non-object document is reported as a single failure under the column name 'v'.
    """
    cast_checks_sql = ", ".join(
        f"if({cast_fails_sql(name, dtype)}, array({literal(name)}, {identifier(name)}), NULL)"
        for name, dtype in fields.items()
        if dtype != "string"
    )
    failures_sql = f"if(is_object, array_compact(array({cast_checks_sql})), array(array('v', string(v))))"
    return (
        with_raw_fields(documents, fields)
        .selectExpr("doc_id", f"explode({failures_sql}) AS failure")
        .selectExpr("doc_id", "failure[0] AS column_name", "failure[1] AS raw_text")
    )


def profile_dimensions(facts: DataFrame) -> DataFrame:
    """Count facts, distinct filers and distinct measures per set of metadata dimension keys."""
    keys_sql = f"array_join({variant.object_keys('metadata')}, ',') AS dimension_keys"
    kind_sql = """CASE WHEN metadata IS NULL THEN 'none'
        WHEN dimension_keys IS NULL THEN 'other' ELSE 'object' END AS kind"""
    return (
        facts.selectExpr(
            keys_sql, kind_sql, "cik", "lower(measure_description) AS measure"
        )
        .groupBy("kind", "dimension_keys")
        .agg(
            expr("count(*) AS fact_count"),
            expr("count(DISTINCT cik) AS filer_count"),
            expr("count(DISTINCT measure) AS measure_count"),
        )
    )


def parse_filing_dates(
    index_documents: DataFrame, formats: Sequence[str] = dates.AUTO_FORMATS
) -> DataFrame:
    """Parse each index entry's filing date and acceptance time using whichever format matches."""
    raw_dates = typed(
        index_documents, {"filed_date": "string", "timestamp_accepted": "string"}
    )
    return raw_dates.selectExpr(
        "doc_id",
        f"{dates.to_date('filed_date', formats)} AS filed_date",
        f"{dates.detect_format('filed_date', formats)} AS date_pattern",
        f"{dates.to_timestamp('timestamp_accepted', formats)} AS timestamp_accepted",
    )


def document_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile keys and types in both document tables, to design views and detect schema drift."""
    profiles = {
        source: profile_keys(read_documents(spark, data_dir, table))
        for source, table in SOURCES.items()
    }
    return labelled_union("source", profiles)


def view_cast_failures(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the typed views' cast failures to a quarantine table and return its contents."""
    failures = {
        source: find_cast_failures(
            read_documents(spark, data_dir, table), FIELDS[table]
        )
        for source, table in SOURCES.items()
    }
    warehouse = warehouse or Warehouse(spark)
    warehouse.create(
        "cast_quarantine", labelled_union("source", failures), or_replace=True
    )
    return warehouse.read("cast_quarantine")


def fact_dimension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the facts' metadata dimensions to show which facts a segment filter retains."""
    return profile_dimensions(
        read_facts(spark, data_dir, "cik", "measure_description", "metadata")
    )


def filing_dates_auto_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the filing dates of all index entries, including those the typed view cannot parse."""
    return parse_filing_dates(read_documents(spark, data_dir, INDEX))
