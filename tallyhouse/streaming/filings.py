"""Incrementally maintain the latest segment figures from the fact and index entry streams."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.filings.revenue import (
    FIGURE_KEY,
    FILING_FIELDS,
    FILING_ORDER,
    join_periodic_filings,
    filter_segment_facts,
)
from tallyhouse.plans.filings.views import FILING_KEY, IS_PERIODIC
from tallyhouse.session import can_broadcast
from tallyhouse.streaming.sink import DEFAULT_BUCKETS, write_stream_to_warehouse
from tallyhouse.warehouse.merge import by_period_and_bucket, upsert_latest
from tallyhouse.warehouse.tables import Warehouse, partition_of

_FACT, _ENTRY = "fact", "entry"
_SALE_COLUMNS = [
    *FILING_KEY,
    *(name for name in FIGURE_KEY + FILING_ORDER if name not in FILING_FIELDS),
]


def track_segment_figures(
    facts: DataFrame,
    entries: DataFrame,
    warehouse: Warehouse,
    table: str,
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Maintain the latest filed net sales per filer, period and product from typed streams.

    Either side of the join can arrive arbitrarily late, and a later entry can change a filing's
    date or name, so join state never expires. It is stored in ``<table>__held`` rather than in
    executor memory, partitioned by join side and filing bucket. Each side of a batch is joined to
    the matching buckets of the other. Replaying a batch duplicates its state rows but does not
    change the result.
    """
    state_table = f"{table}__held"
    sales = filter_segment_facts(facts).select(lit(_FACT).alias("side"), *_SALE_COLUMNS)
    filings = entries.filter(IS_PERIODIC).select(
        lit(_ENTRY).alias("side"), *FILING_FIELDS
    )
    stream = sales.unionByName(filings, allowMissingColumns=True)
    by_year = by_period_and_bucket("year(period_end_date)", ["cik", "product"], buckets)
    by_side = by_period_and_bucket("side", FILING_KEY, buckets)
    warehouse.create_if_missing(
        table, stream.select(*FIGURE_KEY, *FILING_ORDER).schema, by_year
    )
    warehouse.create_if_missing(state_table, stream.schema, by_side)

    def merge_batch(batch_df: DataFrame) -> None:
        old_paths = warehouse.current(state_table).paths
        if new_paths := warehouse.write_for(
            state_table, batch_df.dropna(subset=FILING_KEY)
        ):
            warehouse.attach(state_table, new_paths)
            figures = _join_new_figures(warehouse, state_table, old_paths, new_paths)
            upsert_latest(
                warehouse,
                table,
                figures,
                FIGURE_KEY,
                FILING_ORDER,
                unique_keys=True,
                costly=True,
            )

    return write_stream_to_warehouse(stream, warehouse, table, merge_batch)


def read_current_segment_figures(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the current output of :func:`track_segment_figures`."""
    return warehouse.read(table).drop("form_type")


def _join_new_figures(
    warehouse: Warehouse, state_table: str, old_paths: list[str], new_paths: list[str]
) -> DataFrame:
    """Join facts to entries where either is in ``new_paths``, the directories of a single write."""
    is_old = ~col("_metadata.file_path").contains(posixpath.dirname(new_paths[0]))

    def read_state(paths: set[str]) -> DataFrame:
        return warehouse.read_directories(
            sorted(paths), warehouse.current(state_table).schema_ddl
        )

    def join(
        fact_paths: set[str], entry_paths: set[str], shuffle_hash: bool = False
    ) -> DataFrame:
        facts = read_state(fact_paths).select(*_SALE_COLUMNS, is_old.alias("old_fact"))
        entries = read_state(entry_paths).select(
            *FILING_FIELDS, is_old.alias("old_entry")
        )
        entries = entries.hint("shuffle_hash") if shuffle_hash else entries
        figures = join_periodic_filings(facts, entries, extra=["old_fact", "old_entry"])
        return figures.filter("NOT (old_fact AND old_entry)").drop(
            "old_fact", "old_entry"
        )

    new_fact_paths, all_entry_paths = _filter_to_shared_buckets(
        new_paths, old_paths + new_paths
    )
    old_fact_paths, new_entry_paths = _filter_to_shared_buckets(old_paths, new_paths)
    if can_broadcast(read_state(new_entry_paths).select(*FILING_FIELDS)):
        # Reading the small set of new entries twice avoids shuffling the existing facts.
        return join(new_fact_paths, all_entry_paths).union(
            join(old_fact_paths, new_entry_paths)
        )
    # A shuffle hash join keeps only a task's filings in memory and streams the facts without
    # sorting them, even for a very large filing.
    return join(
        new_fact_paths | old_fact_paths,
        all_entry_paths | new_entry_paths,
        shuffle_hash=True,
    )


def _filter_to_shared_buckets(
    fact_paths: list[str], entry_paths: list[str]
) -> list[set[str]]:
    """Return the fact directories and entry directories for buckets present on both join sides."""
    sides = _map_paths_to_buckets(_FACT, fact_paths), _map_paths_to_buckets(
        _ENTRY, entry_paths
    )
    shared_buckets = set.intersection(*(set(side.values()) for side in sides))
    return [{path for path in side if side[path] in shared_buckets} for side in sides]


def _map_paths_to_buckets(side: str, paths: list[str]) -> dict[str, str]:
    """Map each directory on the given join side to its bucket."""
    labels = {path: partition_of(path).split("_") for path in paths}
    return {
        path: bucket
        for path, (path_side, bucket) in labels.items()
        if path_side == side
    }
