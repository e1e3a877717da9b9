"""Filing deliveries: JSON files of index entries and of facts."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyhouse.functions import variant
from tallyhouse.operators.joins import labelled_union
from tallyhouse.plans.filings.views import ATTRIBUTES, FIELDS, INDEX
from tallyhouse.sources import documents
from tallyhouse.sources.formats import JsonFormat
from tallyhouse.sources.loading import LINEAGE_SCHEMA, OnError, copy_into
from tallyhouse.sources.stage import list_files, path_matches
from tallyhouse.warehouse.results import MaterializedView
from tallyhouse.warehouse.tables import Warehouse

DOCUMENT_SCHEMA = f"v variant, {LINEAGE_SCHEMA}"
# File name prefix for each table, and the shared file format.
FILE_PREFIXES = {INDEX: "report_index", ATTRIBUTES: "report_attributes"}
FILING_FORMAT = JsonFormat(strip_outer_array=True)


def build_file_pattern(*tables: str) -> str:
    """Build a regex that matches the given tables' files in any folder of the stage."""
    return f"(?:.*/)?(?:{'|'.join(re.escape(FILE_PREFIXES[table]) for table in tables)})[^/]*"


def load_documents(warehouse: Warehouse, files: DataFrame, table: str) -> DataFrame:
    """Append a document table's new files from ``files``, skipping any file with an error.

    Creates the table if needed, and returns the load report.
    """
    warehouse.create_if_missing(table, DOCUMENT_SCHEMA)
    table_files = files.filter(path_matches(build_file_pattern(table)))
    return copy_into(warehouse, table, table_files, FILING_FORMAT, OnError.SKIP_FILE)


def load_filings(warehouse: Warehouse, stage: str) -> DataFrame:
    """Load both document tables, and return their load reports labelled by ``table_name``."""
    files = list_files(warehouse.spark, stage)
    reports = {
        table: load_documents(warehouse, files, table) for table in FILE_PREFIXES
    }
    return labelled_union("table_name", reports)


def define_view(warehouse: Warehouse, table: str) -> str:
    """Create a document table's typed view, visible to all sessions, and return its name."""
    view = f"{table}_view"
    query = documents.build_view_query(warehouse.read(table), table, FIELDS[table])
    warehouse.create_view(view, query, [table])
    return view


def get_materialized_view(table: str) -> MaterializedView:
    """Return the typed materialized view of a document table, ``<table>_typed``.

    Queries against it avoid document parsing and push their filters down to Parquet.
    """
    transform = partial(documents.typed, fields=FIELDS[table])
    return MaterializedView(f"{table}_typed", table, transform, row_wise=True)


def validate_files(
    files: DataFrame, file_format: JsonFormat = FILING_FORMAT
) -> DataFrame:
    """Report each file's layout, document count and non-object count without loading it.

    A file containing any invalid JSON has the layout 'broken' and null counts. These are
    exactly the files that a load rejects, since it uses the same reader.
    """
    summary = (
        file_format.read(files, StructType.fromDDL("v variant"))
        .groupBy(expr("_file_path AS file_path"))
        .agg(
            expr("count(_error) + count(_bad_column) = 0 AS valid"),
            expr("max(_layout) AS layout"),
            expr("count(v) AS documents"),
            expr(f"count(v) - count_if({variant.is_object('v')}) AS non_objects"),
        )
    )
    return summary.selectExpr(
        "file_path",
        "if(valid, layout, 'broken') AS layout",
        "if(valid, documents, NULL) AS document_count",
        "if(valid, non_objects, NULL) AS non_objects",
    )
