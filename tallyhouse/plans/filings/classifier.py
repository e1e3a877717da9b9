"""Text classifier that predicts which financial statement a fact belongs to."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, expr

from tallyhouse.functions import text
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.plans.filings.views import read_facts
from tallyhouse.session import checkpoint

logger = logging.getLogger(__name__)

# Hold out whole filers, so that the test set contains feature combinations unseen in training.
HOLDOUT_CONDITION = "cik LIKE '%7'"

_FEATURE_COLUMNS = ["measure_description", "tag", "unit_of_measure", "is_balance"]
# A feature combination bypasses the model if its majority label has at least this many votes.
_MIN_VOTES = 5
# Additive smoothing pseudocount for every (token, label) pair.
_SMOOTHING = 0.01


def classify_statements(
    facts: DataFrame, holdout_condition: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Predict the statement for unlabelled facts and test facts matching ``holdout_condition``.

    Facts share a small number of feature combinations, so training and prediction both use the
    distinct combinations. Those frequent in training keep their majority label. The rest go to a
    naive Bayes model over their tokens, in which every combination counts once: otherwise a few
    very common measures would dominate the token statistics of the long tail.

    ``commonest_statement`` is the majority-class baseline.
    """
    split = f"""CASE WHEN statement IS NULL THEN 'unlabelled'
        WHEN {holdout_condition} THEN 'test' ELSE 'train' END AS split"""
    prepared = facts.selectExpr("*", split, "covered_qtrs = 0 AS is_balance")
    examples = checkpoint(
        prepared.select("doc_id", "split", "statement", *_FEATURE_COLUMNS)
    )
    label = expr("if(split = 'train', statement, NULL) AS majority")
    votes = checkpoint(
        examples.groupBy(*_FEATURE_COLUMNS, label).agg(
            expr("count_if(split = 'train') AS votes")
        )
    )
    totals = votes.groupBy("majority").agg(expr("sum(votes) AS votes"))
    baseline_label = totals.selectExpr("max(struct(votes, majority)).majority").scalar()
    features = _with_prediction(
        checkpoint(latest_per_key(votes, _FEATURE_COLUMNS, ["votes", "majority"]))
    )
    predictions = features.select(
        *_FEATURE_COLUMNS,
        coalesce("guess", "majority", baseline_label).alias("predicted_statement"),
        baseline_label.alias("commonest_statement"),
    )
    to_predict = examples.filter("split != 'train'")
    return lookup_join(
        to_predict, checkpoint(predictions), _FEATURE_COLUMNS, match_nulls=True
    ).drop(*_FEATURE_COLUMNS)


def error_rates(predictions: DataFrame) -> Row:
    """Return the test error rates of the model and the majority-class baseline."""
    test_predictions = predictions.filter("split = 'test'")
    return test_predictions.selectExpr(
        "avg(int(NOT statement <=> predicted_statement)) AS model_error",
        "avg(int(NOT statement <=> commonest_statement)) AS commonest_label_error",
    ).first()


def fact_statement_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict statements for unlabelled facts and test filers, and log the test error rates."""
    columns = (
        "cik",
        "statement",
        "measure_description",
        "tag",
        "unit_of_measure",
        "covered_qtrs",
    )
    predictions = classify_statements(read_facts(spark, data_dir, *columns))
    logger.info("test error: model %s, commonest label %s", *error_rates(predictions))
    return predictions.drop("commonest_statement")


def _with_prediction(features: DataFrame) -> DataFrame:
    """Add ``guess`` to rows below ``_MIN_VOTES``: the most likely label sharing a token with them.

    The model is a table of (token, label) counts, so it scales to any number of labels and tokens.
    """
    description = f"coalesce({text.words('measure_description')}, array())"
    markers = (
        "'first:' || get(words, 0), 'last:' || try_element_at(words, -1), 'tag:' || tag"
    )
    context = "'unit:' || unit_of_measure, 'balance:' || is_balance"
    all_tokens = f"array_union(words, array_compact(array({markers}, {context})))"
    tokens = (
        features.selectExpr("*", f"{description} AS words")
        .selectExpr("*", f"{all_tokens} AS tokens")
        .selectExpr("*", "size(tokens) AS length", "explode(tokens) AS token")
    )
    labelled = tokens.filter("votes > 0").withColumnRenamed("majority", "guess")
    counts = checkpoint(
        labelled.groupBy("token", "guess").agg(expr("count(*) AS uses"))
    )
    total_pseudocount = _SMOOTHING * counts.select("token").distinct().count()
    labels = labelled.groupBy("guess").agg(
        expr("ln(round(sum(1 / length))) AS prior"),
        expr(
            f"ln({_SMOOTHING}D / (count(*) + {total_pseudocount}D)) AS per_unseen_token"
        ),
    )

    candidates = (
        lookup_join(tokens.filter(f"votes < {_MIN_VOTES}"), counts, ["token"])
        .groupBy(*_FEATURE_COLUMNS, "length", "guess")
        .agg(expr(f"sum(log1p(uses / {_SMOOTHING}D)) AS evidence"))
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    score = "round(prior + length * per_unseen_token + evidence, 6) AS score"
    scored = lookup_join(candidates, labels, ["guess"]).selectExpr(
        *_FEATURE_COLUMNS, "guess", score
    )
    predictions = latest_per_key(scored, _FEATURE_COLUMNS, ["score", "guess"]).drop(
        "score"
    )
    return lookup_join(
        features, predictions, _FEATURE_COLUMNS, "left", match_nulls=True
    )
