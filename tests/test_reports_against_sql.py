"""Compare each deterministic report with an independent DuckDB SQL reference query.

Reports run on the supplied tables, on edge-case data, on edge-case data with nearly every key
treated as hot, and on empty tables, where every report must return no rows.
"""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.cli import discover_reports
from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tallyhouse.operators.timeline import SHORT_TIMELINE_SETTING
from tests.helpers import assert_matches_sql, configured, data_dir

REPORTS = discover_reports()


def sql_of(name):
    package = REPORTS[name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), name.upper(), None)


REPORTS_WITH_SQL = sorted(filter(sql_of, REPORTS))
REPORTS_WITH_SKEW_HANDLING = [
    "price_performance",
    "volume_change",
    "company_prices",
    "numbered_deliveries",
    "filer_name_history",
    "fact_restatements",
    "segment_mix_reconciliation",
    "snapshot_retention",
    "restore_points",
    "clone_lineage",
    "result_reuse_audit",
    "access_audit",
    "warehouse_utilisation",
]
FORCE_HOT_KEYS_CONF = {HOT_KEY_ROWS_SETTING: 2, SHORT_TIMELINE_SETTING: 1}
CASES = [
    *((name, tables) for tables in ("supplied", "odd") for name in REPORTS_WITH_SQL),
    *((name, "hot") for name in REPORTS_WITH_SKEW_HANDLING),
    *((name, "empty") for name in sorted(REPORTS)),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, empty_dir):
    """Run the selected cases concurrently, since each is too small to use all the cores."""
    dirs = {
        "supplied": data_dir("sf0.001"),
        "odd": odd_dir,
        "hot": odd_dir,
        "empty": empty_dir,
    }

    def check_report(name, tables):
        session = spark.newSession()
        with configured(session, FORCE_HOT_KEYS_CONF if tables == "hot" else {}):
            result = REPORTS[name](session, dirs[tables])
            if tables == "empty":
                assert result.collect() == []
            else:
                assert_matches_sql(result, sql_of(name), dirs[tables])

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.nodeid: pool.submit(check_report, **item.callspec.params)
        for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_report(request, outcomes, name, tables):
    outcomes[request.node.nodeid].result()
