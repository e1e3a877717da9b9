"""Find the most correlated peer of each time series.

Each series is compressed to a 512-byte sketch, regardless of its length. Sketches are compared by
block matrix multiplication to select a few candidates per series. Only those candidates are scored
exactly, on the full series. The same algorithm is used at every scale, without sampling.

All pairs of blocks are compared. Daily returns are mostly noise, so a series' best peer is barely
closer than the rest, and an index that pruned blocks would miss it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import labelled_union, lookup_join
from tallyhouse.operators.ranking import latest_per_key, top_per_key
from tallyhouse.session import checkpoint

_SKETCH_WIDTH = 512
_MISSING_SENTINEL = -128
# A variance this small relative to the mean square is rounding error in a constant series.
_VARIANCE_EPSILON = 1e-12
_QUERY_BATCH_SIZE = 256
_MATCH_SCHEMA = "id string, peer string, shared_days bigint, correlation double"

# Converts a tile to a matrix with one row per series and NaN for missing values.
Unpacker = Callable[[pd.DataFrame], np.ndarray]


def find_most_correlated(
    observations: DataFrame,
    min_shared_days: int,
    candidates: int = 8,
    block_size: int = 4000,
) -> DataFrame:
    """Return ``(id, peer, shared_days, correlation)`` for each series with a comparable peer.

    ``observations`` has one ``value`` per string ``id`` and integer ``day``. Two series are
    comparable if they overlap on at least ``min_shared_days`` days and neither is constant over
    the overlap. The correlation is the exact Pearson coefficient of the best of the series'
    ``candidates``. A series with no comparable candidate falls back to an exact search of all
    other series. Each task compares about ``block_size`` series with as many others.
    """
    series = checkpoint(
        observations.groupBy("id")
        .agg(expr("sort_array(collect_list(struct(day, value))) AS points"))
        .selectExpr("id", "points.day AS days", "points.value AS levels")
        .where(
            f"size(days) >= {min_shared_days:d} AND array_min(levels) < array_max(levels)"
        )
    )
    peers = series.selectExpr(
        "id AS peer", "days AS peer_days", "levels AS peer_levels"
    )

    def find_top_k(
        queries: DataFrame, targets: DataFrame, unpack: Unpacker, k: int
    ) -> DataFrame:
        matches = _group_into_tiles(queries, targets, block_size).applyInPandas(
            lambda tile: _top_matches_in_tile(tile, unpack, min_shared_days, k),
            _MATCH_SCHEMA,
        )
        return top_per_key(matches, ["id"], "correlation DESC, peer", k).drop("place")

    sketches = checkpoint(
        series.mapInPandas(_build_sketches, "id string, sketch binary")
    )
    pairs = find_top_k(sketches, sketches, _unpack_sketches, candidates).select(
        "id", "peer"
    )
    pairs = lookup_join(pairs, peers, ["peer"]).join(series, "id")
    scored = pairs.mapInPandas(
        lambda batches: _score(batches, min_shared_days), _MATCH_SCHEMA
    )
    best = checkpoint(latest_per_key(scored, ["id"], ["correlation", "peer"]))
    unmatched = checkpoint(series.join(best, "id", "anti"))
    return (
        best
        if unmatched.isEmpty()
        else best.union(find_top_k(unmatched, series, _unpack_series, 1))
    )


def _build_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bucket each centred series by day modulo the sketch width, and quantise the sums to int8."""
    for batch in batches:
        sketches = []
        for days, values in zip(batch["days"], batch["levels"]):
            buckets = days % _SKETCH_WIDTH
            centred = values - values.mean()
            counts = np.bincount(buckets, minlength=_SKETCH_WIDTH)
            sums = np.bincount(buckets, centred, _SKETCH_WIDTH)
            quantised = np.rint(np.nan_to_num(127 * sums / (np.abs(sums).max() or 1)))
            sketches.append(
                np.where(counts > 0, quantised, _MISSING_SENTINEL)
                .astype(np.int8)
                .tobytes()
            )
        yield pd.DataFrame({"id": batch["id"], "sketch": sketches})


def _unpack_sketches(tile: pd.DataFrame) -> np.ndarray:
    values = np.frombuffer(b"".join(tile["sketch"]), np.int8).reshape(len(tile), -1)
    return np.where(values == _MISSING_SENTINEL, np.float32("nan"), values)


def _unpack_series(tile: pd.DataFrame) -> np.ndarray:
    all_days = np.unique(np.concatenate(tile["days"].to_list()))
    matrix = np.full((len(tile), len(all_days)), np.nan)
    for row, days, values in zip(matrix, tile["days"], tile["levels"]):
        row[all_days.searchsorted(days)] = values - np.median(values)
    return matrix


def _group_into_tiles(
    queries: DataFrame, targets: DataFrame, block_size: int
) -> GroupedData:
    """Group rows into a grid of tiles, one for each pair of query block and target block."""
    height, width = (
        max(math.ceil(df.count() / block_size), 1) for df in (queries, targets)
    )
    sides = {
        True: queries.selectExpr(
            "*",
            f"pmod(hash(id), {height}) AS y",
            f"explode(sequence(0, {width - 1})) AS x",
        ),
        False: targets.selectExpr(
            "*",
            f"pmod(hash(id), {width}) AS x",
            f"explode(sequence(0, {height - 1})) AS y",
        ),
    }
    return (
        labelled_union("seeks", sides)
        .repartition(height * width, "x", "y")
        .groupBy("x", "y")
    )


def _top_matches_in_tile(
    tile: pd.DataFrame, unpack: Unpacker, min_shared_days: int, k: int
) -> pd.DataFrame:
    """Return the ``k`` most correlated targets for each query series in the tile."""
    tile = tile.sort_values(["seeks", "id"])
    ids = tile["id"].to_numpy()
    values = unpack(tile)
    n_targets = (~tile["seeks"]).sum()
    if not 0 < n_targets < len(tile):
        return pd.DataFrame()
    codes, matches = pd.factorize(ids)[0], []
    for batch_start in range(n_targets, len(tile), _QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        n_shared, correlation = _pearson(
            values[batch], values[:n_targets], min_shared_days
        )
        correlation[codes[batch, None] == codes[:n_targets]] = np.nan
        top_idx = np.argpartition(-correlation, min(k, n_targets) - 1, axis=1)[:, :k]
        pairs = np.indices(top_idx.shape)[0].ravel(), top_idx.ravel()
        columns = (
            ids[batch][pairs[0]],
            ids[pairs[1]],
            n_shared[pairs].astype(int),
            correlation[pairs],
        )
        matches.append(pd.DataFrame(dict(enumerate(columns))).dropna())
    return pd.concat(matches)


def _score(
    batches: Iterator[pd.DataFrame], min_shared_days: int
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        scores = []
        for pair in batch.itertuples():
            _, idx, peer_idx = np.intersect1d(
                pair.days, pair.peer_days, True, return_indices=True
            )
            x = pair.levels[None, idx]
            y = pair.peer_levels[None, peer_idx]
            _, correlation = _pearson(x - x[:, :1], y - y[:, :1], min_shared_days)
            scores.append((pair.id, pair.peer, len(idx), correlation.item()))
        yield pd.DataFrame(scores).dropna()


def _pearson(
    x: np.ndarray, y: np.ndarray, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-NaN overlap count and correlation for each pair of ``x`` and ``y`` rows."""
    mask_x = (~np.isnan(x)).astype(x.dtype)
    mask_y = (~np.isnan(y)).astype(y.dtype).T
    x, y = np.nan_to_num(x), np.nan_to_num(y).T
    with np.errstate(all="ignore"):
        n_shared = mask_x @ mask_y
        sum_x = x @ mask_y
        sum_y = mask_x @ y
        sum_sq_x, sum_sq_y = x**2 @ mask_y, mask_x @ y**2
        sq_dev_x = sum_sq_x - sum_x**2 / n_shared
        sq_dev_y = sum_sq_y - sum_y**2 / n_shared
        correlation = (x @ y - sum_x * sum_y / n_shared) / np.sqrt(sq_dev_x * sq_dev_y)
    has_variance = (sq_dev_x > _VARIANCE_EPSILON * sum_sq_x) & (
        sq_dev_y > _VARIANCE_EPSILON * sum_sq_y
    )
    return n_shared, np.where(
        has_variance & (n_shared >= min_shared), correlation.clip(-1, 1), np.nan
    )
