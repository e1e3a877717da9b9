"""An interpretable rule-based quality classifier (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are trained on text statistics. Each path from a root is a candidate rule, a
conjunction of threshold conditions. Lasso logistic regression selects and weights a sparse subset,
and the model compiles to a single column expression that Spark evaluates in generated code.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from tallyhouse.llm.statistics import RATIOS, text_statistics
from tallyhouse.llm.training import bounded_sample
from tallyhouse.session import checkpoint

FEATURES = ("n_words", *RATIOS)

_LEARNING_RATE = 0.3
_MIN_LEAF = 3
_NEWTON_STEPS = 20
_COORDINATE_DESCENT_SWEEPS = 15

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self) -> Column:
        """Return the probability of good quality as an expression over the feature columns."""
        log_odds = lit(self.intercept)
        for rule, weight in self.weights.items():
            predicate = reduce(
                operator.and_,
                (condition.holds(col(condition.feature)) for condition in rule),
            )
            log_odds += when(predicate, weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def score_quality(
    documents_df: DataFrame, labels_df: DataFrame, max_rows: int = 20_000
) -> DataFrame:
    """Train on ``(doc_id, quality)`` labels and return ``(doc_id, score)`` for every document.

    The score is the probability of label 1, based only on statistics of the full text. The model
    is fitted on a hash-based sample of at most ``max_rows`` labelled documents.

    Null text is scored as empty text, and identical texts and duplicate rows get the same score.
    Null labels are ignored, and without labels every score is 0.5. Other columns are ignored, and
    empty input produces empty output.
    """
    features_df = checkpoint(text_statistics(documents_df).select("doc_id", *FEATURES))
    model = train_classifier(features_df, labels_df, max_rows)
    return features_df.select("doc_id", model.score().alias("score"))


def train_classifier(
    features_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_rows`` labelled rows of text statistics."""
    valid_labels_df = (
        labels_df.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    labelled_df = features_df.select("doc_id", *FEATURES).join(
        valid_labels_df, "doc_id"
    )
    sample = bounded_sample(labelled_df, "doc_id", max_rows).toArrow()
    features = {name: sample[name].to_numpy().astype(float) for name in FEATURES}
    return fit_rules(features, sample["quality"].to_numpy().astype(float))


def fit_rules(
    features: Features,
    labels: np.ndarray,
    num_trees: int = 24,
    max_depth: int = 3,
    penalty: float = 0.1,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 ``labels``, with an L1 strength of ``penalty / sqrt(n)``."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = sorted(
        set(_boosted_paths(features, labels, prior, num_trees, max_depth)),
        key=_rule_sort_key,
    )
    if not rules:
        return RuleEnsemble(prior, {})
    design = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = _lasso_logistic(
        design, labels, prior, penalty / len(labels) ** 0.5
    )
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _rule_sort_key(rule: Rule) -> tuple:
    return len(rule), rule


def _evaluate_rule(rule: Rule, features: Features) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(features[condition.feature]) for condition in rule]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _boosted_paths(
    features: Features, labels: np.ndarray, prior: float, num_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Fit gradient-boosted trees on 50% row subsamples and yield the path to each non-root node."""
    rng = np.random.default_rng(0)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(num_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        subsample_mask = rng.random(len(labels)) < 0.5
        stack: list[Rule] = [()]
        while stack:
            path = stack.pop()
            node_mask = _evaluate_rule(path, features)
            row_mask = subsample_mask & node_mask
            if len(path) < max_depth and (
                split := _best_split(features, sort_indices, residuals, row_mask)
            ):
                children = [(*path, split), (*path, split._replace(above=True))]
                stack += children
                yield from (tuple(sorted(child)) for child in children)
            else:
                newton_step = residuals[row_mask].sum() / (hessians[row_mask].sum() + 1)
                log_odds += node_mask * _LEARNING_RATE * newton_step


def _best_split(
    features: Features,
    sort_indices: Features,
    residuals: np.ndarray,
    row_mask: np.ndarray,
) -> Condition | None:
    """Return the ``<=`` split that most reduces squared residuals within ``row_mask``, if any."""
    if (num_rows := np.count_nonzero(row_mask)) < 2 * _MIN_LEAF:
        return None
    left_counts = np.arange(1, num_rows)
    meets_min_leaf = np.minimum(left_counts, num_rows - left_counts) >= _MIN_LEAF
    best_split, best_gain = None, 1e-12
    for name, indices in sort_indices.items():
        indices = indices[row_mask[indices]]
        values = features[name][indices]
        left_sums = np.cumsum(residuals[indices] - residuals[indices].mean())[:-1]
        gains = (
            left_sums**2
            / (left_counts * (num_rows - left_counts))
            * (meets_min_leaf & (values[:-1] < values[1:]))
        )
        if gains[idx := gains.argmax()] > best_gain:
            best_split = Condition(name, False, float(values[idx : idx + 2].mean()))
            best_gain = gains[idx]
    return best_split


def _lasso_logistic(
    design: np.ndarray, labels: np.ndarray, prior: float, l1_strength: float
) -> list[float]:
    """Fit one weight per row of ``design``, where the first row is the unpenalised intercept.

    Uses coordinate descent on successive quadratic approximations (Friedman, Hastie and Tibshirani,
    2010). A lower bound on the curvature damps the updates when the classes are separable.
    """
    design = design.astype(np.float32)
    weights = np.append(prior, np.zeros(len(design) - 1))
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(weights.astype(np.float32) @ design)
        gradient = (design @ (labels - probs).astype(np.float32) / len(labels)).astype(
            float
        )
        hessian = (
            (design * np.maximum(probs * (1 - probs), 0.02)) @ design.T / len(labels)
        )
        for _ in range(_COORDINATE_DESCENT_SWEEPS):
            for idx, column in enumerate(hessian):
                rho = gradient[idx] + column[idx] * weights[idx]
                new_weight = (
                    np.sign(rho)
                    * max(abs(rho) - l1_strength * (idx > 0), 0)
                    / column[idx]
                )
                if new_weight != weights[idx]:
                    gradient -= column * (new_weight - weights[idx])
                    weights[idx] = new_weight
    return weights.tolist()
