"""Tests for the rule ensemble classifier, using known synthetic rules and held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.llm.quality_classifier import fit_rules, score_quality
from tallyhouse.llm.queries import quality_scores
from tallyhouse.llm.tables import SCHEMAS, read_corpus
from tests.helpers import assert_rows, data_dir, get_executed_plan, create_df
from tests.llm.helpers import create_edge_case_corpus, supplied


def test_recovers_known_conjunction_and_scores_without_python_udf(spark):
    rng = np.random.default_rng(1)
    features = rng.random((4000, 3))
    true_labels = (features[:, 0] > 0.3) & (features[:, 1] <= 0.6)
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    model = fit_rules(
        dict(zip("xyz", features[:3000].T)), noisy_labels[:3000].astype(float)
    )
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {condition.feature for condition in top_rule} == {"x", "y"} and len(
        model.weights
    ) < 40

    held_out = create_df(
        spark, "x double, y double, z double", features[3000:].tolist()
    )
    scored = held_out.repartition(1).select(model.score())
    assert "Python" not in get_executed_plan(scored)
    scores = np.array(held_out.select(model.score()).collect()).ravel()
    assert np.abs(scores - np.where(true_labels[3000:], 0.97, 0.03)).mean() < 0.03


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    scores = quality_scores(spark, input_dir).collect()
    labels = dict(zip(supplied("labels", "doc_id"), supplied("labels", "quality")))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    assert all(
        row.predicted == (row.score >= 0.7) and 0 < row.score < 1 for row in scores
    )
    eval_pairs = [
        (r.predicted, labels[r.doc_id])
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    errors = sum(predicted != label for predicted, label in eval_pairs)
    assert errors <= 0.5 * sum(label == 0 for _, label in eval_pairs)

    is_held_out = col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_quality = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    flipped_labels = read_corpus(spark, input_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    masked_documents = read_corpus(spark, input_dir).withColumns(
        {"lang": lit(""), "source": lit("")}
    )
    masked_documents.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(quality_scores(spark, str(tmp_path)), scores)


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (1, 0.9, 1), (0, 0, 0.1)]
)
def test_handles_edge_case_documents_with_single_class_or_null_labels(
    spark, label, low, high
):
    documents = create_edge_case_corpus(spark)
    labels = create_df(
        spark,
        SCHEMAS["labels"],
        [(doc_id, label, None) for doc_id in [*range(11), 3, None]],
    )
    scores = [row.score for row in score_quality(documents, labels).collect()]
    assert (
        len(scores) == documents.count() and low <= min(scores) <= max(scores) <= high
    )


def test_empty_corpus_returns_no_scores(spark):
    assert_rows(
        score_quality(
            create_edge_case_corpus(spark).limit(0),
            create_df(spark, SCHEMAS["labels"], []),
        ),
        [],
    )
