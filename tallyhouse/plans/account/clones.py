"""Account-wide clone lineage, storage sharing and namespace teardown."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.literals import literal
from tallyhouse.operators.graph import find_roots
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.account import REPORT_TIME
from tallyhouse.plans.account.catalog import DISTINCT_PATHS
from tallyhouse.session import checkpoint, new_scratch_path
from tallyhouse.sources.tables import SCHEMAS, read_table
from tallyhouse.warehouse.branches import COMMIT_ORDER, TABLE_KEY, get_live_tables


def build_lineage(snapshot_log: DataFrame) -> DataFrame:
    """Return each clone with its parent and its root table, following any intermediate clones.

    Names can be reused after a drop, so a table is identified by the log entry that created it.
    A clone's parent is the latest table created under the source name as of the cloned snapshot.
    """
    creations = snapshot_log.filter("op IN ('create', 'clone')")
    clones = snapshot_log.filter("op = 'clone'")
    sources = clones.selectExpr(
        "seq AS node", "if(source_seq < seq, source_seq, NULL) AS seq"
    )
    sources = sources.join(snapshot_log.select("seq", *TABLE_KEY), "seq", "left")
    edges = Timeline(creations, TABLE_KEY, time="seq", value="seq").look_up(
        sources, "seq", "parent"
    )

    lineage = find_roots(edges).selectExpr(
        "node AS seq", "parent AS parent_seq", "root AS root_seq", "depth"
    )
    roots = creations.selectExpr(
        "seq AS root_seq", "namespace AS root_namespace", "table_name AS root_table"
    )
    return (
        clones.select("seq", *TABLE_KEY)
        .join(lineage, "seq")
        .join(roots, "root_seq")
        .select("seq", *TABLE_KEY, "parent_seq", *roots.columns, "depth")
    )


def storage_sharing(snapshot_log: DataFrame) -> DataFrame:
    """Return the total, shared and attributed directory counts for each live table.

    Each directory is attributed in equal parts to the tables that reference it.
    """
    table_paths = _explode_paths(
        get_live_tables(snapshot_log.select(*TABLE_KEY, *COMMIT_ORDER, "op", "paths"))
    )
    ref_counts = table_paths.groupBy("path").agg(expr("count(*) AS holders"))
    return (
        lookup_join(table_paths, ref_counts, ["path"], "left")
        .groupBy(*TABLE_KEY)
        .agg(
            expr("count(path) AS path_count"),
            expr("count_if(holders > 1) AS shared_paths"),
            expr("coalesce(sum(1 / holders), 0) AS attributed_paths"),
        )
    )


def drop_namespace_tables(
    spark: SparkSession, log_path: str, suffix: str, now: datetime
) -> DataFrame:
    """Drop every live table whose namespace ends in ``suffix`` by appending to a stored log.

    Returns the dropped tables with the number of their directories that remaining tables still
    reference. No data is deleted. The operation is idempotent: a rerun, or a retry after a
    failure, drops only the tables that are still live.
    """
    log = spark.read.schema(SCHEMAS["snapshot_log"]).parquet(log_path)
    live = checkpoint(get_live_tables(log))
    should_drop = f"endswith(namespace, {literal(suffix)})"
    tables_to_drop = live.filter(should_drop)

    if not tables_to_drop.isEmpty():
        next_seq = log.selectExpr("max(seq) + 1").first()[0]
        drop_entries = tables_to_drop.selectExpr(
            f"{next_seq}L + monotonically_increasing_id() AS seq",
            f"'{uuid.uuid4()}' AS query_id",
            *TABLE_KEY,
            "'drop' AS op",
            "slice(paths, 1, 0) AS paths",
            "schema_ddl",
            f"greatest(committed_at, {literal(now)}) AS committed_at",
            "bigint(NULL) AS source_seq",
        )
        drop_entries.write.mode("append").parquet(log_path)

    used_paths = _explode_paths(live.filter(f"NOT {should_drop}")).selectExpr(
        "path", "true AS in_use"
    )
    return (
        lookup_join(
            _explode_paths(tables_to_drop), used_paths.distinct(), ["path"], "left"
        )
        .groupBy(*TABLE_KEY, expr("seq AS last_seq"))
        .agg(
            expr("count(path) AS path_count"), expr("count(in_use) AS paths_still_used")
        )
    )


def clone_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lineage of every clone back to its root table."""
    return build_lineage(read_table(spark, data_dir, "snapshot_log"))


def clone_storage_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much storage each live table shares with its clones or its source."""
    return storage_sharing(read_table(spark, data_dir, "snapshot_log"))


def namespace_teardown(
    spark: SparkSession,
    data_dir: str,
    suffix: str = "__dev",
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Tear down development namespaces in a scratch copy of the log; the input is not modified."""
    log_path = new_scratch_path(spark, "snapshot-log")
    read_table(spark, data_dir, "snapshot_log").write.parquet(log_path)
    return drop_namespace_tables(spark, log_path, suffix, now)


def _explode_paths(snapshots: DataFrame) -> DataFrame:
    """Return one row per table and directory; an empty table keeps one row with a null path."""
    return snapshots.selectExpr(
        *TABLE_KEY, "seq", f"explode_outer({DISTINCT_PATHS}) AS path"
    )
