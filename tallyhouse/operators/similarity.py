"""Exact Jaccard similarity join that uses prefix filtering to avoid a cross join.

Each set's tokens are sorted by ascending frequency. If two sets overlap enough, their first two
common tokens must fall within a prefix of both, so sets are joined on pairs of prefix tokens
(Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). A 64-bit bitmap of each set prunes
most false positives during the join (Sandes, Teodoro and Melo, "Bitmap Filter", 2020), and the
remaining candidates are verified against the full sets. There are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.operators.joins import labelled_union, lookup_join
from tallyhouse.session import checkpoint

# Larger sets generate too many prefix token pairs, so they are joined on single tokens instead.
_MAX_PAIRED_SET_SIZE = 64
# Tolerance that prevents floating-point error from tightening a bound.
_EPSILON = 1e-9


def jaccard_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return all ``(left_id, right_id, similarity)`` with a similarity of at least ``threshold``.

    Both inputs must have a unique ``id`` column and a ``tokens`` array without duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    bound = threshold - _EPSILON
    sets = checkpoint(
        _sort_tokens_by_frequency(
            labelled_union("side", {"left": left, "right": right})
        )
    )
    left = sets.filter("side = 'left'")
    right = sets.filter("side = 'right'")

    # The left set's size picks the signature type; the right set covers every size it can match.
    low, high = 1 / bound, _MAX_PAIRED_SET_SIZE
    paired = f"size > {low} AND size <= {high}"
    left_signatures = _prefix_signatures(left, bound, paired, single=f"NOT ({paired})")
    right_signatures = _prefix_signatures(
        right,
        bound,
        paired=f"size <= {high / bound}",
        single=f"size <= {low / bound} OR size >= {high * bound}",
    )
    min_hamming_distance = "greatest(bit_count(l.bits ^ r.bits), abs(l.size - r.size))"
    bitmap_filter = (
        f"{min_hamming_distance} <= (l.size + r.size) * {(1 - bound) / (1 + bound)}D"
    )
    candidates = (
        left_signatures.alias("l")
        .join(
            right_signatures.alias("r"),
            expr(f"l.signature = r.signature AND {bitmap_filter}"),
        )
        .selectExpr("l.id AS left_id", "r.id AS right_id")
        .distinct()
    )
    for side, df in {"left": left, "right": right}.items():
        full_sets = df.selectExpr(f"id AS {side}_id", f"tokens AS {side}_tokens")
        candidates = lookup_join(candidates, full_sets, [f"{side}_id"])
    similarity = (
        "size(array_intersect(left_tokens, right_tokens))"
        " / size(array_union(left_tokens, right_tokens)) AS similarity"
    )
    scored = candidates.selectExpr("left_id", "right_id", similarity)
    return scored.filter(col("similarity") >= threshold)


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    tokens = sets.selectExpr("side", "id", "explode(tokens) AS token")
    with_frequency = lookup_join(tokens, tokens.groupBy("token").count(), ["token"])
    return with_frequency.groupBy("side", "id").agg(
        expr("sort_array(collect_list(struct(count, token))).token AS tokens"),
        expr("count(*) AS size"),
        expr("bit_or(shiftleft(1L, pmod(hash(token), 64))) AS bits"),
    )


def _prefix_signatures(
    sets: DataFrame, bound: float, paired: str, single: str
) -> DataFrame:
    """Return one row per set and signature, the hash of a prefix token or token pair.

    The SQL predicates ``paired`` and ``single`` select which sets get each type of signature.
    """
    max_unmatched = f"int(size - ceil(size * {bound}D))"
    singles = (
        f"transform(slice(tokens, 1, {max_unmatched} + 1), token -> xxhash64(token))"
    )
    pairs = f"""flatten(transform(slice(tokens, 1, {max_unmatched} + 1), (token, i) ->
        transform(slice(tokens, i + 2, {max_unmatched} + 1 - i), later -> xxhash64(token, later))))"""
    signatures = (
        f"concat(if({single}, {singles}, array()), if({paired}, {pairs}, array()))"
    )
    return sets.selectExpr("id", "size", "bits", f"explode({signatures}) AS signature")
