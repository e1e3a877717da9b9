"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a randomly ordered document queue that repeats every epoch. A document's virtual
finish time is its source's cumulative word count through that document, divided by the source's
target. Queues are merged by finish time and truncated at the budget, so the full mix and every
contiguous range of it have the target proportions. Only ids and sizes are shuffled, never text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
)

from tallyhouse.llm.ordering import deterministic_random, with_offsets
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.windows import with_running_sum
from tallyhouse.session import checkpoint

_WORD = r"[^\x20\x09-\x0D]+"


def round_robin_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code point order, null last."""
    sources_df = checkpoint(
        documents.select("source").distinct().withColumn("_all", lit(0))
    )
    ranked_df = with_running_sum(
        sources_df, ["_all"], [asc_nulls_last("source")], "rank", lit(1)
    )
    weight = get(
        lit(list(map(float, weights))), expr(f"int((rank - 1) % {len(weights)})")
    )
    return ranked_df.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan that mixes ``(doc_id, source, text)`` rows into ``budget`` words.

    ``weights`` has the columns ``source`` and ``weight``. The budget defaults to the corpus size.
    A source's ``target`` is its share of the budget, capped at ``max_epochs`` times its
    ``source_size``; any excess is redistributed to the other sources by weight.

    Returns one row per document with ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``taken`` (words sampled) and ``mix_offsets`` (each copy's starting word offset).
    Documents are never split, so each source ends up within one document of its target.

    Null or blank text has size 0 and is never sampled, nor is a source without a positive weight.
    A null source forms its own group. Duplicate rows are queued separately, and finish time ties
    are broken by source. Extra columns are ignored, and empty input returns no rows. The result is
    deterministic.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("bigint")
    doc_sizes = checkpoint(
        documents.select("doc_id", "source", word_count.alias("size"))
    )
    if budget is None:
        budget = doc_sizes.agg(F.sum("size")).first()[0] or 0

    sort_key = deterministic_random(seed, "doc_id")
    queue_df = with_offsets(
        doc_sizes, ["source"], sort_key, ["doc_id", "size"], "size", "ahead"
    )
    targets_df = _allocate_budget(doc_sizes, weights, budget, max_epochs)
    queue_df = lookup_join(queue_df, targets_df, ["source"], match_nulls=True)
    queue_df = checkpoint(queue_df.withColumn("row", monotonically_increasing_id()))

    copies_df = (
        queue_df.selectExpr("*", f"explode(sequence(0, {max_epochs - 1:d})) AS epoch")
        .withColumn("sent", expr("epoch * source_size + ahead"))
        .filter("size > 0 AND sent < target")
        .selectExpr(
            "row", "source", "size", "sent", "try_divide(sent + size, target) AS finish"
        )
    )
    sampled_df = (
        with_offsets(
            copies_df, [], col("finish"), ["source", "sent"], "size", "mix_offset"
        )
        .filter(col("mix_offset") < budget)
        .groupBy("row")
        .agg(expr("sort_array(collect_list(mix_offset)) AS mix_offsets"))
    )
    return queue_df.join(sampled_df, "row", "left").selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "size * coalesce(array_size(mix_offsets), 0) AS taken",
        "coalesce(mix_offsets, array()) AS mix_offsets",
    )


def apply_mix(documents: DataFrame, mix_plan: DataFrame) -> DataFrame:
    """Emit each row of ``documents`` as many times as ``mix_plan`` samples it, in arbitrary order.

    Rows that share a ``doc_id`` all use the maximum copy count for that id.
    """
    counts_df = mix_plan.groupBy("doc_id").agg(expr("max(size(mix_offsets)) AS copies"))
    rows_df = documents.select("doc_id", struct("*").alias("row"))
    joined_df = lookup_join(
        rows_df, counts_df.filter("copies > 0"), ["doc_id"], match_nulls=True
    )
    return joined_df.selectExpr("inline(array_repeat(row, copies))")


def _allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling and return ``(source, source_size, target)``."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(expr("double(max(weight)) AS weight"))
    sources_df = checkpoint(
        lookup_join(
            source_sizes, weights, ["source"], "left", match_nulls=True
        ).withColumns(
            {
                "weight": expr("greatest(weight, 0)"),
                "most": col("source_size") * max_epochs,
            }
        )
    )
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("most") < col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("most")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = least("most", col("weight") * words_per_weight)
            return sources_df.select("source", "source_size", target.alias("target"))
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_n_capped = n_capped
