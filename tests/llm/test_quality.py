"""Tests for the gradient-boosted trees, their text features and their accuracy on held-out documents."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    to_multiset,
    write_data_dir,
    generate_low_quality_text,
    generate_prose,
    table,
    with_clashing_columns,
)
from tillproof.llm import quality, queries, recipe
from tillproof.llm.boosting import Booster
from tillproof.llm.text_statistics import STATISTICS, text_statistics


class RecordingBooster:
    def fit(self, features, labels):
        return sorted(labels)


@pytest.fixture(scope="module")
def ring():
    points = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (np.hypot(points[:, 0], points[:, 1]) < 1.2).astype(float)
    return Booster().fit(points[:3000], labels[:3000]), points[3000:], labels[3000:]


def test_trees_learn_nonlinear_decision_boundary(ring):
    forest, points, labels = ring
    assert np.mean((forest.predict(points) > 0.5) == labels) > 0.97


def test_vectorized_prediction_matches_per_tree_traversal(ring):
    forest, points, _ = ring

    def reference_predict(point: np.ndarray) -> float:
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + math.exp(-margin))

    assert forest.predict(points[:50]) == pytest.approx(
        [reference_predict(point) for point in points[:50]]
    )


def test_stump_splits_at_midpoint_and_takes_newton_step():
    booster = Booster(trees=1, depth=1, learning_rate=1)
    forest = booster.fit(
        np.array([[0.0], [1.0], [5.0], [6.0]]), np.array([0.0, 0.0, 1.0, 1.0])
    )
    assert forest.thresholds.tolist() == [[3.0]]
    assert forest.leaves[0] == pytest.approx([-1 / 1.5, 1 / 1.5])


def test_text_statistics_match_expected_values():
    text_stats, empty_stats, null_stats = text_statistics(
        ["Go go go.\n\nGo go go.\n#1 #1", "", None]
    )
    expected = {
        "upper_case_share": 2 / 26,
        "digit_share": 2 / 26,
        "distinct_word_share": 4 / 8,
        "top_word_share": 2 / 8,
        "stuttered_word_share": 1 / 8,
        "distinct_pair_share": 5 / 7,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {
        name: text_stats[STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not empty_stats.any() and not null_stats.any()


def test_held_out_sample_documents_are_classified_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert all(
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    )
    assert predictions[predictions.quality == 1].predicted.mean() > 0.99
    assert predictions[predictions.quality == 0].predicted.mean() < 0.05


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, tmp_path):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (n, generate_prose(n) if n % 4 else generate_low_quality_text(n), "en")
            for n in range(120)
        ],
    )
    labels = table(spark, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(120)])
    flipped_label = F.when(recipe.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    data_dirs = [
        write_data_dir(tmp_path / "plain", documents=docs, labels=labels),
        write_data_dir(
            tmp_path / "changed",
            documents=docs.withColumn(
                "lang", F.col("doc_id").cast("string")
            ).repartition(3),
            labels=labels.withColumn("quality", flipped_label),
        ),
    ]
    baseline, changed = (
        to_multiset(queries.quality_scores(spark, data_dir)) for data_dir in data_dirs
    )
    assert baseline == changed
    assert all(predicted == (doc_id % 4 > 0) for doc_id, _, _, predicted in baseline)


def test_training_respects_max_examples_with_duplicate_ids(spark):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n % 50, generate_prose(n, 10 + n)) for n in range(200)],
    )
    labels = table(spark, LABELS_SCHEMA, [(n, 1) for n in range(50)])
    assert (
        len(quality.train(docs, labels, max_examples=10, booster=RecordingBooster()))
        == 10
    )


def test_training_averages_conflicting_labels_and_ignores_invalid_ones(
    spark, odd_documents
):
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (1, 0), (3, 0), (4, None), (5, 7), (None, 1), (99, 1)],
    )
    tables = map(with_clashing_columns, (odd_documents, labels))
    assert quality.train(*tables, booster=RecordingBooster()) == [0, 0.5]


@pytest.mark.parametrize(
    "labelled", [[], [(n, 1) for n in range(7)], [(1, 1), (3, 0), (6, 1)]]
)
def test_all_edge_case_documents_are_scored(spark, odd_documents, tmp_path, labelled):
    docs = with_clashing_columns(odd_documents).coalesce(1)
    labels = table(spark, LABELS_SCHEMA, labelled)
    data_dir = write_data_dir(tmp_path, documents=docs, labels=labels)
    rows = queries.quality_scores(spark, data_dir).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 10 and all(0 < row.score < 1 for row in rows)
    assert scores[3] == scores[4]
    assert labelled or set(scores.values()) == {0.5}


def test_empty_input_returns_no_rows(spark, tmp_path):
    tables = {
        "documents": table(spark, DOCUMENTS_SCHEMA, []),
        "labels": table(spark, LABELS_SCHEMA, [(1, 1)]),
    }
    assert (
        queries.quality_scores(spark, write_data_dir(tmp_path, **tables)).collect()
        == []
    )
