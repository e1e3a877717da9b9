"""Tests for warehouse DML, cloning, recovery, upserts, result caching and roles."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tallyhouse.filesystem import publish_atomically
from tallyhouse.plans.account import access, catalog, clones
from tallyhouse.sources import documents
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.warehouse import branches, merge, recovery, roles
from tallyhouse.warehouse.logs import Snapshot
from tallyhouse.warehouse.results import MaterializedView, serve_report
from tallyhouse.warehouse.tables import TableError, Warehouse
from tests.helpers import assert_rows, create_df, write_files

SCHEMA = "id bigint, name string"
ROWS = [(1, " Crème "), (1, " Crème "), (2, None), (None, "two\nlines")]
CORRUPTED_ROWS = [(row_id, "oops") for row_id, _ in ROWS]


@pytest.fixture(autouse=True)
def table(spark, warehouse):
    warehouse.create("t", create_df(spark, SCHEMA, ROWS))


def list_data_files(warehouse):
    return set(Path(warehouse.root.removeprefix("file:"), "data").rglob("*.parquet"))


def test_append_update_truncate_and_replace(spark, warehouse):
    original_df = warehouse.read("MAIN.T")
    warehouse.append("t", create_df(spark, "name string, id int", [("new", 3)]))
    warehouse.update("t", {"id": "id * 10", "name": "string(id)"}, where="id > 1")
    assert_rows(warehouse.read("t"), [*ROWS[:2], (20, "2"), ROWS[3], (30, "3")])
    warehouse.create(
        "t", warehouse.read("t").filter("id = 1").distinct(), or_replace=True
    )
    assert_rows(warehouse.read("t"), ROWS[:1])
    warehouse.truncate("t")
    assert (
        warehouse.read("t").isEmpty()
        and warehouse.read("t").schema == original_df.schema
    )
    assert_rows(original_df, ROWS)


def test_update_rewrites_only_affected_directories(spark, warehouse):
    original_paths = warehouse.current("t").paths
    warehouse.append("t", create_df(spark, SCHEMA, [(3, "new")]))
    warehouse.update("t", {"name": "NULL"}, where="id = 3")
    assert warehouse.current("t").paths[:1] == original_paths
    assert_rows(warehouse.read("t"), [*ROWS, (3, None)])


def test_rejects_invalid_statements(warehouse):
    with pytest.raises(TableError, match="already exists"):
        warehouse.create("t", SCHEMA)
    with pytest.raises(TableError, match="does not exist"):
        warehouse.truncate("missing")
    with pytest.raises(TableError, match="no column"):
        warehouse.update("t", {"nmae": "'x'"})
    with pytest.raises(ValueError, match="retention"):
        warehouse.create("u", SCHEMA, retention_hours=91 * 24)


def test_statement_is_atomic(spark, warehouse):
    reader = Warehouse(spark, warehouse.root)
    with pytest.raises(ZeroDivisionError), warehouse.statement("two changes"):
        warehouse.truncate("t")
        warehouse.create("u", SCHEMA)
        assert warehouse.read("t").isEmpty() and not reader.exists("u")
        raise ZeroDivisionError
    assert_rows(warehouse.read("t"), ROWS)
    assert not warehouse.exists("u")


def test_commit_fails_on_write_conflict(spark, warehouse):
    with pytest.raises(TableError, match="another session"), warehouse.statement(
        "slow"
    ):
        warehouse.update("t", {"name": "'oops'"})
        Warehouse(spark, warehouse.root).truncate("t")
    assert warehouse.read("t").isEmpty()


def test_concurrent_commits_either_persist_or_raise(spark, warehouse):
    barrier = threading.Barrier(4, timeout=60)

    def try_create_table(table_name):
        session = Warehouse(spark, warehouse.root)
        with suppress(TableError):
            with session.statement(f"CREATE TABLE {table_name}"):
                session.record(Snapshot("main", table_name, "create", [], SCHEMA))
                barrier.wait()
            return table_name

    with ThreadPoolExecutor(barrier.parties) as pool:
        trials = [
            list(pool.map(try_create_table, [f"{n}{c}" for c in "abcd"]))
            for n in range(20)
        ]
    created = [(table_name,) for trial in trials for table_name in trial if table_name]
    assert len(created) == len(trials)
    assert_rows(
        branches.list_tables(warehouse, "main").select("table_name"), [("t",), *created]
    )


def test_atomic_publish_via_hadoop_never_overwrites(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.store.link./logs", tmp_path.as_uri())
    write_files(tmp_path, {"first": "1", "second": "2"})
    publish_atomically(spark, "viewfs://store/logs/first", "viewfs://store/logs/entry")
    with pytest.raises(FileExistsError):
        publish_atomically(
            spark, "viewfs://store/logs/second", "viewfs://store/logs/entry"
        )
    assert (tmp_path / "entry").read_text() == "1"


def test_serve_report_does_not_conflict_with_concurrent_write(spark, warehouse):
    with warehouse.statement("slow"):
        warehouse.update("t", {"name": "'oops'"})
        result = serve_report(
            Warehouse(spark, warehouse.root), "all", lambda df: df, ["t"]
        )
    assert_rows(warehouse.read("t"), CORRUPTED_ROWS)
    assert_rows(result.rows, ROWS)


def test_clone_is_zero_copy_and_independent_of_source(warehouse):
    files_before = list_data_files(warehouse)
    branches.clone_table(warehouse, "t", "dev.t")
    assert list_data_files(warehouse) == files_before
    with pytest.raises(TableError, match="already exists"):
        branches.clone_table(warehouse, "t", "dev.t")
    warehouse.update("t", {"name": "'oops'"})
    assert_rows(warehouse.read("dev.t"), ROWS)
    warehouse.drop("dev.t")
    assert_rows(warehouse.read("t"), CORRUPTED_ROWS)


def test_namespace_clone_and_drop_apply_to_all_tables(warehouse):
    warehouse.create("u", SCHEMA)
    warehouse.create("gone", SCHEMA)
    warehouse.drop("gone")
    branches.clone_namespace(warehouse, "main", "dev")
    assert_rows(
        branches.list_tables(warehouse, "dev").select("table_name"), [("t",), ("u",)]
    )
    with pytest.raises(TableError, match="already has tables"):
        branches.clone_namespace(warehouse, "main", "dev")
    for _ in range(2):
        branches.drop_namespace(warehouse, "main")
    assert branches.list_tables(warehouse, "main").isEmpty()
    assert_rows(warehouse.read("dev.t"), ROWS)


def test_database_clone_includes_schemas_and_views_without_collect(
    spark, warehouse, monkeypatch
):
    for name in ("prod.a.t", "prod.b.t", "prod_eu.a.t"):
        branches.clone_table(warehouse, "t", name)
    warehouse.create_view(
        "prod.a.size", "SELECT count(*) AS n, '{}' AS note FROM t", ["t"]
    )
    files_before = list_data_files(warehouse)
    with monkeypatch.context() as patch:
        collected = []
        collect = type(warehouse.read("t")).collect
        patch.setattr(
            type(warehouse.read("t")),
            "collect",
            lambda df: collected.extend(collect(df)) or [],
        )
        branches.clone_namespace(warehouse, "prod", "dev")
    assert list_data_files(warehouse) == files_before and not collected

    size_view = warehouse.register("dev.a.size")
    warehouse.truncate("dev.a.t")
    assert_rows(
        spark.table(size_view).union(warehouse.read("prod.a.size")),
        [(0, "{}"), (4, "{}")],
    )
    with pytest.raises(TableError, match="is a view"):
        warehouse.truncate("dev.a.size")
    branches.drop_namespace(warehouse, "prod")
    with pytest.raises(TableError, match="does not exist"):
        warehouse.read("prod.b.t")
    assert_rows(
        warehouse.read("dev.b.t").union(warehouse.read("prod_eu.a.t")), ROWS * 2
    )


def test_view_fails_after_table_drop_and_resolves_after_undrop(spark, warehouse):
    warehouse.create("docs", "v variant")
    documents.create_view(spark, "counts", warehouse.register("docs"), {"n": "bigint"})
    warehouse.append(
        "docs",
        documents.parse_json_columns(create_df(spark, "v string", [('{"N":"7"}',)])),
    )
    files_before = list_data_files(warehouse)
    warehouse.drop("docs")
    with pytest.raises(AnalysisException):
        spark.table("counts")
    recovery.undrop(warehouse, "docs")
    assert_rows(spark.table("counts"), [(7,)])
    assert list_data_files(warehouse) == files_before


def test_strict_view_raises_on_invalid_cast(spark):
    json_df = create_df(
        spark, "v string", [('{"N":null}',), ("{}",), ('{"N":"seven"}',)]
    )
    assert_rows(documents.typed(json_df, {"n": "bigint"}), [(None,)] * 3)
    with pytest.raises(SparkRuntimeException, match="n is not a bigint: seven"):
        documents.typed(json_df, {"n": "bigint"}, strict=True).collect()


def test_undrop_requires_unused_name_and_drop_within_retention(warehouse, clock):
    with pytest.raises(TableError, match="in use"):
        recovery.undrop(warehouse, "t")
    with pytest.raises(TableError, match="no table"):
        recovery.undrop(warehouse, "missing")
    warehouse.drop("t")
    clock.advance(hours=24)
    with pytest.raises(TableError, match="outside the 24 hours"):
        recovery.undrop(warehouse, "t")


def test_captures_query_id_and_rolls_back_update(spark, warehouse, clock):
    warehouse.update("t", {"name": "'oops'"})
    update_query_id = warehouse.last_query_id
    updated_at = clock()
    clock.advance(hours=1)
    assert recovery.capture_query_id(warehouse) == update_query_id
    assert spark.sql("SELECT session.query_id").first()[0] == update_query_id
    assert_rows(recovery.read_before(warehouse, "t", update_query_id), ROWS)
    changes_df = recovery.get_statement_changes(warehouse, "t", update_query_id).filter(
        "id = 1"
    )
    assert_rows(
        changes_df, [("removed", 2, *ROWS[0]), ("added", 2, *CORRUPTED_ROWS[0])]
    )
    recovery.roll_back(warehouse, "t", update_query_id)
    assert_rows(warehouse.read("t"), ROWS)
    assert_rows(recovery.read_as_of(warehouse, "t", updated_at), CORRUPTED_ROWS)
    assert recovery.capture_query_id(warehouse, limit=1) is None
    assert recovery.capture_query_id(Warehouse(spark, warehouse.root)) is None


def test_time_travel_rejects_unknown_or_expired_versions(warehouse, clock):
    create_query_id = warehouse.last_query_id
    start_time = clock()
    warehouse.truncate("t")
    for query_id in (None, "unknown", create_query_id):
        with pytest.raises(TableError):
            recovery.read_before(warehouse, "t", query_id)
    with pytest.raises(TableError, match="did not exist"):
        recovery.read_as_of(warehouse, "t", start_time - timedelta(microseconds=1))
    clock.advance(hours=24)
    with pytest.raises(TableError, match="outside"):
        recovery.read_before(warehouse, "t", warehouse.last_query_id)
    with pytest.raises(TableError, match="outside"):
        recovery.read_as_of(warehouse, "t", start_time)


def test_account_reports_run_on_warehouse_snapshot_log(warehouse, clock):
    branches.clone_table(warehouse, "t", "branch")
    branches.clone_table(warehouse, "branch", "twig")
    warehouse.update("t", {"name": "'oops'"})
    [superseded_path] = warehouse.current("t").paths
    warehouse.truncate("t")
    clock.advance(hours=25)
    log_df = warehouse.snapshot_log()
    expired_df = catalog.expired_paths(log_df, clock(), [24, 48])
    assert_rows(expired_df.select("retention_hours", "path"), [(24, superseded_path)])
    lineage_df = clones.build_lineage(log_df).select(
        "table_name", "root_table", "depth"
    )
    assert_rows(lineage_df, [("branch", "t", 1), ("twig", "t", 2)])
    with pytest.raises(ValueError, match="retention"):
        catalog.expired_paths(log_df, clock(), [90 * 24 + 1])


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_upsert_rewrites_only_affected_partitions(
    spark, warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(merge, "BROADCAST_KEY_BYTES", broadcast_bytes)
    schema = "part string, id int, value int"
    rows = [("a/b=%", 1, 1), ("a/b=%", 2, 1), ("kept", 1, 1), (None, None, 1)]
    warehouse.create("p", create_df(spark, schema, rows), partition_by="part")
    paths_before = set(warehouse.current("p").paths)
    changes = [("a/b=%", 1, 2), (None, None, 2), ("", 1, 2)]
    merge.upsert(warehouse, "p", create_df(spark, schema, changes), ["part", "id"])
    assert_rows(warehouse.read("p"), rows[1:3] + changes)
    assert len(paths_before & set(warehouse.current("p").paths)) == 1

    merge.upsert_latest(
        warehouse, "p", create_df(spark, schema, rows), ["part", "id"], ["value"]
    )
    warehouse.update("p", {"value": "9"}, where="id = 2")
    assert_rows(warehouse.read("p"), [("a/b=%", 2, 9), rows[2], *changes])


@pytest.mark.parametrize(("partition_by", "directories"), [(None, 1), ("id", 3)])
def test_compaction_merges_files_and_preserves_rows(
    spark, warehouse, partition_by, directories
):
    warehouse.create("c", SCHEMA, partition_by=partition_by)
    for _ in range(3):
        warehouse.append("c", create_df(spark, SCHEMA, ROWS))
    merge.compact(warehouse, "c")
    assert len(warehouse.read("c").inputFiles()) == directories
    assert_rows(warehouse.read("c"), ROWS * 3)


def test_cached_result_is_reused_until_expiry_or_input_change(spark, warehouse, clock):
    report_calls = []

    def report(df, least=0):
        report_calls.append(least)
        return df.filter(f"id > {least}")

    def serve(**parameters):
        session = Warehouse(spark, warehouse.root, clock=clock)
        return serve_report(session, "report", report, ["t"], parameters)

    assert not serve().reused
    clock.advance(hours=23)
    assert serve().reused and not serve(least=1).reused
    clock.advance(hours=1)
    assert not serve().reused
    warehouse.update("t", {"name": "'oops'"})
    assert_rows(serve().rows, CORRUPTED_ROWS[:3])
    assert serve().reused and report_calls == [0, 1, 0, 0]


def test_cached_view_result_is_invalidated_when_base_table_changes(warehouse):
    warehouse.create_view("names", "SELECT name FROM t", ["t"])
    for expected in (ROWS, CORRUPTED_ROWS):
        result = serve_report(warehouse, "all", lambda df: df, ["names"])
        assert_rows(result.rows, [(name,) for _, name in expected])
        warehouse.update("t", {"name": "'oops'"})


def test_materialized_view_refreshes_incrementally_after_append(spark, warehouse):
    input_row_counts = []

    def query(df):
        input_row_counts.append(df.count())
        return df.select("name")

    view = MaterializedView("names", "t", query, row_wise=True)
    view.refresh(warehouse)
    warehouse.append("t", create_df(spark, SCHEMA, [(3, "new")]))
    assert view.is_stale(warehouse) and warehouse.read("names").count() == 4
    view.refresh(warehouse)
    view.refresh(warehouse)
    assert not view.is_stale(warehouse) and warehouse.read("names").count() == 5
    warehouse.update("t", {"name": "'oops'"})
    view.refresh(warehouse)
    assert_rows(warehouse.read("names"), [("oops",)] * 5)
    assert list(filter(None, input_row_counts)) == [4, 1, 5]


def test_materialized_view_is_rebuilt_when_query_changes(warehouse):
    def make_view(threshold):
        return MaterializedView(
            "big", "t", lambda df: df.filter(f"id > {threshold}"), row_wise=True
        )

    make_view(0).refresh(warehouse)
    assert make_view(1).is_stale(warehouse) and not make_view(0).is_stale(warehouse)
    make_view(1).refresh(warehouse)
    assert_rows(warehouse.read("big"), [ROWS[2]])


def test_access_audit_reflects_role_lifecycle(spark, warehouse, clock):
    for name in (roles.MEMBERS_TABLE, roles.GRANTS_TABLE):
        warehouse.create(name, SCHEMAS[name])
    privilege = ("USAGE", "WAREHOUSE", "compute")
    users_df = create_df(spark, "user_name string", [("ann",)])
    steps = [
        (lambda: None, "not_member"),
        (lambda: roles.grant_role(warehouse, "dba", users_df), "no_grant"),
        (
            lambda: roles.grant_privileges(warehouse, "dba", [privilege, privilege]),
            "ok",
        ),
        (lambda: roles.revoke_privileges(warehouse, "dba", [privilege]), "no_grant"),
        (lambda: roles.drop_role(warehouse, "dba"), "not_member"),
    ]
    requests = []
    for request_id, (step, _) in enumerate(steps):
        clock.advance(hours=1)
        step()
        requests.append((request_id, clock(), "ann", "dba", *privilege))

    snapshot_count = warehouse.snapshot_log().count()
    roles.drop_role(warehouse, "dba")
    assert warehouse.snapshot_log().count() == snapshot_count
    role_dfs = warehouse.read(roles.MEMBERS_TABLE), warehouse.read(roles.GRANTS_TABLE)
    audit_df = access.audit_requests(
        create_df(spark, "access_requests", requests), *role_dfs
    )
    assert_rows(
        audit_df.select("request_id", "reason"),
        enumerate(reason for _, reason in steps),
    )


def test_drop_namespace_tables_is_idempotent(spark, odd_dir, tmp_path, clock):
    log_path = str(tmp_path / "log")
    original_df = spark.read.parquet(f"{odd_dir}/snapshot_log.parquet")
    original_df.write.parquet(log_path)
    drop_count = clones.drop_namespace_tables(spark, log_path, "__dev", clock()).count()
    assert (
        drop_count
        and clones.drop_namespace_tables(spark, log_path, "__dev", clock()).isEmpty()
    )
    seq_df = spark.read.parquet(log_path).select("seq").distinct()
    assert seq_df.count() == original_df.count() + drop_count
