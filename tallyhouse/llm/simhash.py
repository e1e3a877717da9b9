"""Near-duplicate detection using SimHash (Charikar, 2002) and pivot distance tables.

By the triangle inequality, the difference between two fingerprints' Hamming distances to any pivot
is a lower bound on their distance to each other. Taking the largest difference over many pivots
prunes almost every pair, so exact distances are computed only for the remaining candidates.

To distribute the search across tasks, distinct fingerprints are first assigned to small buckets
(cells) such that every near-duplicate pair shares at least one. No step produces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, expr, lit
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import map_text_rows, batch_slices
from tallyhouse.operators.graph import connected_components, local_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import checkpoint, repartition_if_few_splits

_HASH_SEED = 42
_MAX_BATCH_SHINGLES = 1 << 15
_MAX_BATCH_MEMBERS = 1 << 15


def simhash(text: str, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash, setting each bit set in over half of the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. Text shorter than ``shingle_words`` is one shingle; text with no words gives 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), _HASH_SEED) for shingle in shingles], "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_BATCH_SHINGLES):
        bits = np.unpackbits(hashes[start : start + _MAX_BATCH_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its minimum ``doc_id``.

    Null and blank texts have fingerprint 0, which is matched like any other. Long text is not
    truncated. Duplicate rows are preserved, and ``component_id`` is null only if every ``doc_id``
    in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprint = map_text_rows(
        partial(simhash, shingle_words=shingle_words), "bigint", "text"
    )
    texts = repartition_if_few_splits(documents.select("doc_id", "text"), "doc_id")
    fingerprinted = texts.select("doc_id", fingerprint.alias("fingerprint"))
    return group_fingerprints(fingerprinted, max_distance)


def group_fingerprints(
    df: DataFrame, max_distance: int = 2, pivots: int = 32, cell_size: int = 1024
) -> DataFrame:
    """Add ``component_id`` to ``(doc_id, fingerprint)`` rows.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    ``pivots`` and ``cell_size`` affect performance only, not the result.
    """
    df = checkpoint(df.select("doc_id", "fingerprint"))
    distinct = checkpoint(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )

    pivot_values = np.random.default_rng(0).integers(
        2**64, size=pivots, dtype=np.uint64
    )
    buckets = _bucket_fingerprints(
        distinct.select("fingerprint"), max_distance, cell_size
    )
    edges = buckets.mapInArrow(
        partial(_find_edges, pivot_values, max_distance), "a bigint, b bigint"
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    nodes = distinct.join(components, "fingerprint", "left")
    nodes = checkpoint(
        nodes.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    component_lookup = lookup_join(nodes, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(df, component_lookup, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each near-duplicate group, with all its columns.

    Ties on ``doc_id`` are broken by ascending text.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    # An array join key is never null, so null ids match and the window reuses the join's shuffle.
    canonical_ids = groups.filter("doc_id <=> component_id").selectExpr(
        "array(doc_id) AS id"
    )
    rows = documents.selectExpr("array(doc_id) AS id", "struct(*) AS row")
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("row.text"))
    ranked = rows.join(canonical_ids, "id", "semi").withColumn("place", row_number)
    return ranked.filter("place = 1").select("row.*")


def _bucket_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Bucket fingerprints so that every pair within ``max_distance`` shares a bucket.

    The bits are split round-robin into ``max_distance + 1`` masks. A near-duplicate pair must match
    under at least one mask, so fingerprints are bucketed by their value under each. Buckets larger
    than ``cell_size``, such as dense clusters of near duplicates, are split recursively on the bits
    that still vary within them, until all are small.
    """

    def build_masks_sql(varying_bits: str) -> str:
        bit_positions = (
            f"filter(sequence(0, 63), bit -> getbit({varying_bits}, bit) = 1)"
        )
        return f"""transform(sequence(0, {max_distance:d}), mask -> aggregate(
            filter({bit_positions}, (bit, rank) -> rank % {max_distance + 1} = mask),
            0L, (chosen, bit) -> chosen | shiftleft(1L, bit))) AS masks"""

    def split_buckets(members: DataFrame) -> DataFrame:
        exploded = members.selectExpr("cell", "fingerprint", "explode(masks) AS mask")
        return exploded.selectExpr(
            "xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint"
        )

    initial_masks = expr(f"(SELECT {build_masks_sql('-1L')})")
    finalized = []
    members = split_buckets(
        fingerprints.withColumns({"cell": lit(0), "masks": initial_masks})
    )
    while True:
        oversized = checkpoint(
            members.groupBy("cell")
            .agg(
                expr("count(*) AS n"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS v"),
            )
            .filter(f"n > {cell_size:d} AND bit_count(v) > {max_distance}")
            .selectExpr("cell", build_masks_sql("v"))
        )
        if oversized.isEmpty():
            break
        with_masks = checkpoint(lookup_join(members, oversized, ["cell"], "left"))
        finalized.append(with_masks.filter("masks IS NULL").drop("masks"))
        members = split_buckets(with_masks)
    buckets = (
        reduce(DataFrame.unionByName, finalized, members)
        .repartition("cell")
        .groupBy("cell")
    )
    return buckets.agg(collect_list("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )


def _find_edges(
    pivots: np.ndarray, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each bucket and yield at most one edge per member, preserving connected components."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for row_slice in batch_slices(sizes, _MAX_BATCH_MEMBERS):
            members = batch["members"][row_slice].flatten().to_numpy()
            bucket_ids = np.repeat(
                np.arange(row_slice.stop - row_slice.start), sizes[row_slice]
            )
            left, right = find_near_pairs(
                members.view(np.uint64), bucket_ids, pivots, max_distance
            )
            yield pa.record_batch(
                list(local_components(members[left], members[right])), ["a", "b"]
            )


def find_near_pairs(
    fingerprints: np.ndarray,
    bucket_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return a 2 x N array of index pairs for same-bucket fingerprints within ``max_distance``.

    Each bucket is sorted by distance to the first pivot. The forward scan from each member stops
    once that distance differs by more than ``max_distance``.
    """
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    sort_key = bucket_ids * 256 + pivot_distances[:, 0]
    order = np.argsort(sort_key)
    fingerprints = fingerprints[order]
    pivot_distances = pivot_distances[order]
    sort_key = sort_key[order]

    pairs = [np.empty((2, 0), np.int64)]
    active = np.arange(len(order))
    for offset in count(1):
        active = active[active + offset < len(order)]
        active = active[sort_key[active + offset] - sort_key[active] <= max_distance]
        if not active.size:
            return order[np.hstack(pairs)]
        lower_bound = np.abs(
            pivot_distances[active] - pivot_distances[active + offset]
        ).max(axis=1)
        candidates = active[lower_bound <= max_distance]
        distance = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[distance <= max_distance]
        pairs.append(np.stack([matches, matches + offset]))
