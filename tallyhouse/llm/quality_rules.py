"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The method is Learn then Test (Angelopoulos et al., 2021). Each combination of candidate cutoffs
defines a null hypothesis: its false rejection rate in a stratum exceeds the tolerance. Each is
tested on a labelled holdout with an exact binomial test, Bonferroni-corrected for the number of
combinations and strata. The guarantee holds simultaneously for all combinations whose null
hypothesis is rejected, so the best of them can be selected on the same data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.llm.statistics import text_statistics
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import checkpoint

# Reject documents that are too short or too repetitive. These rules apply regardless of labels.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Candidate cutoffs for each statistic. A document is rejected if its value exceeds the cutoff.
CANDIDATE_CUTOFFS = {
    "symbols_per_word": (0.1, 0.25, 0.5, 1.0),
    "capital_share": (0.25, 0.4, 0.6),
    "dup_line_share": (0.3, 0.5, 0.7),
    "doubled_share": (0.1, 0.25, 0.5),
    "word_length": (10.0, 14.0, 20.0),
}

_CUTOFFS_SCHEMA = (
    "pooled boolean, stratum string, cutoffs array<double>,"
    " n_good bigint, good_rejected bigint, n_bad bigint, bad_rejected bigint"
)


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings: the false rejection bound and the candidate cutoffs.

    With probability ``confidence``, simultaneously across strata, each stratum's cutoffs reject at
    most ``false_rejection`` of the good documents that pass the base rules. This assumes the
    labelled documents are a random sample. Strata with fewer than ``min_good`` good labels are too
    small to calibrate individually; they are pooled, and the guarantee holds for the pool.
    """

    stratum: str = "lang"
    false_rejection: float = 0.05
    confidence: float = 0.95
    min_good: int = 500
    candidates: Mapping[str, Sequence[float]] = field(
        default_factory=CANDIDATE_CUTOFFS.copy
    )

    @property
    def ladders(self) -> dict[str, list[float]]:
        """Each rule's cutoffs, ordered from lenient to strict. The first disables the rule."""
        return {
            rule: [math.inf, *sorted(map(float, cutoffs), reverse=True)]
            for rule, cutoffs in self.candidates.items()
        }


def apply_quality_rules(
    documents: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Calibrate the rules on ``(doc_id, quality)`` labels, where 1 is good, and apply them.

    Returns one row per document: ``doc_id``, ``stratum``, its statistics, ``base_failed``, the
    names of its ``failed_rules``, and ``kept``.

    Null or blank text fails the base rules, and long text is not truncated. A value equal to its
    cutoff passes. Null is treated as its own stratum. Duplicate rows are evaluated individually. If
    the labels validate no cutoff, only the base rules apply. Other columns are ignored, and empty
    input produces empty output.
    """
    stratum = col(control.stratum).cast("string").alias("stratum")
    stats = text_statistics(documents, stratum).withColumn(
        "base_failed", expr(BASE_FAILURE_CONDITION)
    )
    stats = checkpoint(stats)
    calibration = checkpoint(calibrate(stats, labels, control))

    pooled_row = calibration.where("pooled").first()
    default_cutoffs = lit(
        pooled_row.cutoffs if pooled_row else [math.inf] * len(control.candidates)
    )
    stratum_cutoffs = calibration.where("NOT pooled").select("stratum", "cutoffs")
    failed_rule_cols = [
        when(col(rule) > coalesce("cutoffs", default_cutoffs)[index], rule)
        for index, rule in enumerate(control.candidates)
    ]
    return (
        lookup_join(stats, stratum_cutoffs, ["stratum"], "left", match_nulls=True)
        .withColumn("failed_rules", array_compact(array(*failed_rule_cols)))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("cutoffs")
    )


def drop_rejected(
    documents: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Drop the rows :func:`apply_quality_rules` rejects, and any that share their ``doc_id``."""
    rejected_ids = (
        apply_quality_rules(documents, labels, control)
        .where("NOT kept")
        .select("doc_id")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    return lookup_join(rows, rejected_ids, ["doc_id"], "anti", match_nulls=True).select(
        "row.*"
    )


def calibrate(stats: DataFrame, labels: DataFrame, control: RiskControl) -> DataFrame:
    """Select ``cutoffs``, one per rule, for each large stratum and for the pooled small strata.

    ``stats`` contains ``doc_id``, ``stratum``, ``base_failed`` and the statistics. All labelled
    documents are used, with duplicates counted once. Null labels are ignored, and a document with
    conflicting labels is treated as good. Each task receives only a histogram, with at most one row
    per combination of cutoffs.
    """
    doc_labels = labels.where("quality IN (0, 1)").groupBy("doc_id")
    doc_labels = doc_labels.agg(expr("max(quality) = 1 AS good"))
    holdout = (
        stats.where("NOT base_failed")
        .join(doc_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    cutoff_indices = array(
        *(_strictest_passed_index(*rule) for rule in control.ladders.items())
    )
    histogram = checkpoint(
        holdout.groupBy("stratum", cutoff_indices.alias("rungs")).agg(
            expr("count_if(good) AS n_good"), expr("count_if(NOT good) AS n_bad")
        )
    )

    strata = histogram.groupBy("stratum").agg(
        (F.sum("n_good") < control.min_good).alias("pooled")
    )
    n_large, n_small = strata.selectExpr(
        "count_if(NOT pooled)", "count_if(pooled)"
    ).first()
    n_tests = max(n_large + bool(n_small), 1) * math.prod(
        map(len, control.ladders.values())
    )
    choose_cutoffs = partial(
        _choose_cutoffs, control, (1 - control.confidence) / n_tests
    )
    return (
        lookup_join(histogram, strata, ["stratum"], match_nulls=True)
        .groupBy("pooled", expr("if(pooled, NULL, stratum) AS stratum"), "rungs")
        .agg(F.sum("n_good").alias("n_good"), F.sum("n_bad").alias("n_bad"))
        .groupBy("pooled", "stratum")
        .applyInPandas(lambda key, cells: choose_cutoffs(key, cells), _CUTOFFS_SCHEMA)
    )


def max_allowed_failures(trials: int, rate: float, level: float) -> int:
    """Return the largest failure count that rules out a true rate above ``rate``, or -1 if none.

    This is the largest k with P(Binomial(trials, rate) <= k) <= level, or equivalently the largest
    whose Clopper-Pearson upper bound is at most ``rate``. ``level`` must be below 0.5.
    """
    k = np.arange(int(trials * rate))
    log_ratios = np.log((trials - k) / (k + 1) * rate / (1 - rate))
    log_pmf = trials * math.log1p(-rate) + np.append(0, np.cumsum(log_ratios))
    return (
        int(np.count_nonzero(np.logaddexp.accumulate(log_pmf) <= math.log(level))) - 1
    )


def _strictest_passed_index(rule: str, cutoffs: list[float]) -> Column:
    return size(F.filter(lit(cutoffs), lambda cutoff: col(rule) <= cutoff)) - 1


def _choose_cutoffs(
    control: RiskControl, level: float, key: tuple, cells: pd.DataFrame
) -> pd.DataFrame:
    """Select the valid cutoffs that maximize bad minus good rejections, most lenient on ties."""
    cutoff_grid = list(control.ladders.values())
    good_rejected, bad_rejected = (
        _count_rejections(cells, name, cutoff_grid) for name in ("n_good", "n_bad")
    )
    n_good = int(cells["n_good"].sum())
    n_bad = int(cells["n_bad"].sum())

    strictness = np.indices(good_rejected.shape).sum(axis=0)
    is_valid = (
        good_rejected <= max_allowed_failures(n_good, control.false_rejection, level)
    ) | (strictness == 0)
    ranking = np.lexsort(
        [strictness.ravel(), (good_rejected - bad_rejected).ravel(), ~is_valid.ravel()]
    )
    best = np.unravel_index(ranking[0], good_rejected.shape)
    cutoffs = [candidates[index] for candidates, index in zip(cutoff_grid, best)]
    return pd.DataFrame(
        [(*key, cutoffs, n_good, good_rejected[best], n_bad, bad_rejected[best])]
    )


def _count_rejections(
    cells: pd.DataFrame, count_col: str, cutoff_grid: list[list[float]]
) -> np.ndarray:
    """Return how many of the documents counted in ``count_col`` each cutoff combination rejects."""
    pass_counts = np.zeros([len(cutoffs) for cutoffs in cutoff_grid], np.int64)
    pass_counts[tuple(np.stack(cells["rungs"]).T)] = cells[count_col]
    for axis in range(pass_counts.ndim):
        pass_counts = np.flip(np.flip(pass_counts, axis).cumsum(axis), axis)
    return cells[count_col].sum() - pass_counts
