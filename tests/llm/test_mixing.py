"""Test raking (iterative proportional fitting) against a NumPy reference and on sampled output."""

import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.datasets import physical_plan
from tests.llm.corpus import DOCUMENTS_SCHEMA, to_multiset, table, with_clashing_columns
from tillproof.llm import queries, recipe
from tillproof.llm.mixing import (
    FixedShares,
    TemperatureShares,
    calibrate_probabilities,
    sample_mixture,
    topic_by_keywords,
)

STRATA_SCHEMA = "source string, lang string, topic string, n_tokens bigint"


def collect_probabilities(strata_df) -> dict:
    return {row[:-2]: row.probability for row in strata_df.collect()}


def test_raking_matches_numpy_reference(spark):
    token_counts = np.random.default_rng(1).integers(200, 1000, (3, 2, 2))
    levels = {"source": ["a", "b", None], "lang": ["en", "de"], "topic": ["x", "y"]}
    shares = [np.array([0.5, 0.3, 0.2]), np.array([0.7, 0.3]), np.array([0.4, 0.6])]
    fitted = token_counts.astype(float)
    for axis in [0, 1, 2] * 200:
        view = np.moveaxis(fitted, axis, -1)
        view *= 0.2 * token_counts.sum() * shares[axis] / view.sum(axis=(0, 1))

    strata = list(product(*levels.values()))
    docs = table(
        spark,
        STRATA_SCHEMA,
        [(*stratum, n) for stratum, n in zip(strata, token_counts.ravel().tolist())],
    )
    targets = {
        name: FixedShares(dict(zip(levels[name], marginal)))
        for name, marginal in zip(levels, shares)
    }
    expected = dict(zip(strata, (fitted / token_counts).ravel()))
    assert collect_probabilities(
        calibrate_probabilities(docs, targets, 0.2)
    ) == pytest.approx(expected, rel=1e-3)


def test_sample_matches_target_marginals_for_correlated_columns(spark, scattered):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'hot', string(id % 5)) AS source",
        "IF(id % 3 = 0 AND id % 7 > 1 OR id % 7 = 0, 'en', 'fr') AS lang",
        "10 + id % 11 * IF(id % 3 = 0, 30, 10) AS n_tokens",
    )
    targets = {"source": TemperatureShares(0), "lang": FixedShares({"en": 2, "fr": 3})}
    sample = sample_mixture(docs, targets, 0.2, draw_by=["doc_id"])
    sample_pdf, (total_tokens,) = sample.toPandas(), docs.agg(F.sum("n_tokens")).first()
    shares = {
        name: sample_pdf.groupby(name).n_tokens.sum() / (0.2 * total_tokens)
        for name in targets
    }
    assert sample_pdf.doc_id.is_unique
    assert list(shares["source"]) == pytest.approx([1 / 6] * 6, rel=0.08)
    assert dict(shares["lang"]) == pytest.approx({"en": 0.4, "fr": 0.6}, rel=0.04)


def test_probability_is_one_for_undersized_strata_and_zero_for_unlisted(spark):
    docs = table(
        spark,
        "source string, n_tokens int",
        [("a", 90), ("b", 10), ("c", 100), ("d", 0)],
    )
    targets = {"source": FixedShares({"a": 1, "b": 1, "d": 1, "absent": 5})}
    expected = {("a",): 50 / 90, ("b",): 1, ("c",): 0, ("d",): 0}
    assert collect_probabilities(
        calibrate_probabilities(docs, targets, 0.5)
    ) == pytest.approx(expected)


def test_last_target_takes_precedence_on_conflict(spark):
    docs = table(spark, STRATA_SCHEMA, [("a", "en", None, 100), ("b", "de", None, 100)])
    targets = {
        "source": FixedShares({"a": 3, "b": 1}),
        "lang": FixedShares({"en": 1, "de": 3}),
    }
    expected = {("a", "en"): 0.25, ("b", "de"): 0.75}
    assert collect_probabilities(
        calibrate_probabilities(docs, targets, 0.5)
    ) == pytest.approx(expected)


def test_assigns_topic_with_most_distinct_keyword_matches(spark):
    texts = [("goal goal goal tax bank",), ("goal tax",), ("nothing",), ("",), (None,)]
    keywords = {"sport": ["goal"], "money": ["tax", "bank"]}
    topic = topic_by_keywords(F.split("text", " "), keywords, "-")
    actual = [
        row[0] for row in table(spark, "text string", texts).select(topic).collect()
    ]
    assert actual == ["money", "sport", "-", "-", "-"]


def test_keeps_all_edge_case_rows_without_downsampling(odd_documents):
    docs = with_clashing_columns(
        odd_documents.withColumn("n_tokens", F.length("text") + 1)
    )
    sample = sample_mixture(
        docs, {"source": TemperatureShares(1), "lang": TemperatureShares(1)}, 1.0
    )
    assert set(sample.columns) == set(docs.columns)
    assert to_multiset(sample.select(odd_documents.columns)) == to_multiset(
        odd_documents
    )


def test_duplicate_rows_are_sampled_together_regardless_of_partitioning(spark):
    docs = spark.range(400).selectExpr(
        "id % 200 AS doc_id", "'a' AS text", "1 AS n_tokens"
    )
    samples = [
        to_multiset(
            sample_mixture(docs.repartition(n), {"text": TemperatureShares(1)}, 0.5)
        )
        for n in (1, 5)
    ]
    assert samples[0] == samples[1]
    assert set(samples[0].values()) == {2} and 70 < len(samples[0]) < 130


def test_downsamples_corpus_by_half_without_python_udfs(spark, medium_data):
    sample = queries.mixed_documents(spark, medium_data)
    assert 400 < sample.count() < 650
    assert not re.search("Python|Pandas|Arrow|RDD", physical_plan(sample))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_returns_empty_sample(spark, rows):
    assert recipe.build_mixture(table(spark, DOCUMENTS_SCHEMA, rows)).collect() == []


def test_rejects_invalid_fraction_and_negative_shares(odd_documents):
    with pytest.raises(ValueError, match="fraction"):
        calibrate_probabilities(odd_documents, {"source": TemperatureShares(1)}, 1.5)
    with pytest.raises(ValueError, match="negative"):
        FixedShares({"a": -1})
