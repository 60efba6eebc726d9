"""Tests for model accuracy on holdout data and for the absence of data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.datasets import connect_duckdb, approx_rows, values
from tillproof.models import (
    brand_costs,
    error_rules,
    merchant_classes,
    merchant_clusters,
)
from tillproof.models.mismatch_risk import ATTRIBUTES, score_mismatch_risk
from tillproof.models.missing_targets import estimate_targets
from tillproof.plans.fee_audit import (
    ERROR_CLASSES,
    UNCLASSIFIED,
    ErrorRules,
    compare_folded,
    compute_error_costs,
)
from tillproof.queries import models as queries
from tillproof.queries.fees import fee_applied_groups, fee_rate_comparison
from tillproof.queries.rates import rate_card_current
from tillproof.sources.scratch import materialize
from tillproof.sources.tables import Tables

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


@pytest.fixture(scope="module")
def compared(spark, medium_data):
    groups = fee_applied_groups(spark, medium_data)
    rates = rate_card_current(spark, medium_data)
    return materialize(compare_folded(groups, rates), "compared")


def test_risk_ranks_holdout_mismatches_above_matches_without_leakage(compared):
    scores = score_mismatch_risk(compared, MAY)
    by_risk = scores.toPandas().groupby("risk")[["compared", "mismatched"]].sum()
    positives = by_risk.mismatched
    negatives = by_risk.compared - by_risk.mismatched
    assert (positives * (negatives.cumsum() - negatives / 2)).sum() / (
        positives.sum() * negatives.sum()
    ) > 0.66
    assert 0 < by_risk.index.min() and by_risk.index.max() < 1

    flipped_holdout_label = F.col("fee_comparison") == (F.col("trx_date") < MAY)
    flipped_df = compared.withColumn("fee_comparison", flipped_holdout_label)
    assert values(
        score_mismatch_risk(flipped_df, MAY), *ATTRIBUTES, "risk"
    ) == approx_rows(values(scores, *ATTRIBUTES, "risk"))


def test_risk_defaults_to_one_half_without_history(compared):
    assert set(values(score_mismatch_risk(compared, date(2000, 1, 1)), "risk")) == {0.5}


def test_discovered_rules_can_be_used_as_error_classes(spark, medium_data, compared):
    # Synthetic brand name with characters that need escaping.
    brand_col = F.when(F.expr("fee_difference < 0"), "O'Card\\").otherwise(
        F.col("card_brand")
    )
    comparisons = compared.withColumn("card_brand", brand_col)
    discovered = error_rules.discover_rules(comparisons).collect()
    *rules, remainder = discovered
    assert (
        "Card" in rules[0].rule
        and remainder.rule is None
        and remainder.share_of_unclassified < 0.25
    )
    assert all(
        rule.rule_precision >= 0.9 and rule.rule.count(" AND ") <= 1 for rule in rules
    )

    new_classes = {rule.rule: rule.rule for rule in rules}
    extended_rules = ErrorRules(
        ERROR_CLASSES | new_classes, excluded=list(ERROR_CLASSES)
    )
    audited = fee_rate_comparison(spark, medium_data).withColumn(
        "card_brand", brand_col
    )
    class_counts = (
        compute_error_costs(audited, extended_rules)
        .groupBy("error_classification")
        .count()
    )
    assert dict(class_counts.collect()) == {
        row.rule or UNCLASSIFIED: row.discrepancies for row in discovered
    }


def test_discovers_all_qualifying_rules(spark, inputs):
    codes = ["5411", *(str(7000 + i) for i in range(13))]
    sales = (
        {"transaction_code": code, "transaction_date": f"2025-06-0{day}"}
        for code in codes
        for day in range(1, 6)
    )
    inputs.add("settlements", *sales)
    inputs.add(
        "transaction_facts", *({"transaction_code": c, "mcc_code": c} for c in codes)
    )
    inputs.add(
        "rate_card", *({"mcc_code": c, "fee_card_present": f"1.{c}"} for c in codes[1:])
    )
    inputs.add("rate_card", {}, {}, {})
    discovered = queries.unclassified_error_rule_discovery(spark, inputs.folder)
    assert values(discovered, "rule IS NOT NULL", "discrepancies") == [(True, 5)] * 13


def test_classifier_beats_majority_class_baseline(spark, medium_data):
    predictions = queries.merchant_class_model(spark, medium_data).toPandas()
    labelled = predictions.dropna(subset="recorded_class")
    baseline_accuracy = labelled.recorded_class.value_counts(normalize=True).max()
    assert 1 - labelled.disagrees.mean() > baseline_accuracy + 0.3
    assert set(predictions.predicted_class) <= set(labelled.recorded_class)


def test_prediction_excludes_merchants_own_label(inputs):
    merchant_ids = ["recorded", "conflicting", "absent"]
    features = merchant_classes.build_merchant_features(
        inputs.add(
            "settlements", *({"merchant_id": m} for m in merchant_ids * 10 + ["small"])
        ),
        inputs.add("transaction_facts", {}),
    )
    labels = [
        ("recorded", "A"),
        ("recorded", None),
        ("conflicting", "B"),
        ("conflicting", "C"),
    ]
    segments = inputs.add(
        "segmentacion",
        *({"rut_comercio": m, "clasificacion_final": c} for m, c in labels),
    )
    assert values(merchant_classes.predict_classes(features, segments)) == [
        ("absent", None, "A", False),
        ("conflicting", None, "A", False),
        ("recorded", "A", None, False),
    ]


def test_clusters_are_compact_and_assigned_by_nearest_centroid(spark, medium_data):
    merchants = queries.merchant_behaviour_clusters(spark, medium_data).toPandas()
    features = merchants[list(merchant_clusters.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(merchants.cluster_no).mean()
    distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == merchants.cluster_no).mean() >= 0.95
    assert (
        np.choose(merchants.cluster_no, distances.T).sum()
        <= (scaled.values**2).sum() / 2
    )


@pytest.mark.parametrize(("amounts", "clusters"), [([5, 5], 1), ([5, 5, 900], 2)])
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, inputs, amounts, clusters
):
    sales = [
        {"merchant_id": str(n), "gross_amount": amount}
        for n, amount in enumerate(amounts)
    ]
    inputs.add("settlements", *sales * 5)
    inputs.add("transaction_facts", {}, {"card_present_flag": "No"})
    merchants = queries.merchant_behaviour_clusters(spark, inputs.folder)
    assert values(merchants, "credit_share", "remote_share") == [(1, 0.5)] * len(
        amounts
    )
    assert len(set(values(merchants, "cluster_no"))) == clusters


def test_tariff_fit_matches_numpy_least_squares(spark, medium_data):
    groups = connect_duckdb(medium_data).sql(
        """SELECT marca, tarjeta_presente, list([abs(monto_total), cost]::double[])
           FROM (SELECT *, coalesce(list_sum([*COLUMNS('^col_')]), 0) AS cost FROM costos_marcas)
           WHERE monto_total IS NOT NULL
           GROUP BY ALL HAVING count(*) >= 30 ORDER BY ALL NULLS FIRST"""
    )
    expected = []
    for brand, card_present, points in groups.fetchall():
        x, y = np.array(points).T
        slope, intercept = np.polyfit(x, y, 1)
        expected.append(
            (
                brand,
                card_present,
                len(x),
                intercept,
                slope,
                np.corrcoef(x, y)[0, 1] ** 2,
            )
        )
    assert values(queries.brand_tariff_fit(spark, medium_data)) == approx_rows(expected)


def test_constant_cost_has_null_r_squared_and_constant_amount_has_no_fit(inputs):
    constant_cost = [
        {"marca": "flat", "monto_total": amount, "col_3": 0.1} for amount in range(30)
    ]
    constant_amount = [
        {"marca": "fixed", "monto_total": (-1) ** cost, "col_3": cost}
        for cost in range(30)
    ]
    fits = brand_costs.fit_tariffs(
        inputs.add("costos_marcas", *constant_cost, *constant_amount)
    )
    assert values(fits) == approx_rows([("flat", None, 30, 0.1, 0.0, None)])


def test_forecast_beats_the_historical_mean(spark, medium_data):
    forecast = queries.billable_volume_forecast(spark, medium_data).toPandas()
    errors = (
        forecast[["forecast_rows", "baseline_rows"]]
        .sub(forecast.actual_rows, axis=0)
        .abs()
        .sum()
    )
    assert len(forecast) == 3 * 28 and errors.forecast_rows < 0.5 * errors.baseline_rows


def test_forecast_zero_fills_missing_days_and_ignores_holdout_rows(spark):
    offsets = {"one day": [-1] * 4 + [1] * 50, "fading": [-4] * 8, "no history": [0]}
    ledger = spark.createDataFrame(
        [
            (source, MAY + timedelta(days=offset))
            for source in offsets
            for offset in offsets[source]
        ],
        "fuente string, tx_time date",
    )
    assert values(brand_costs.forecast_volume(ledger, MAY, days=2).drop("fecha")) == [
        ("fading", 0, 2, 0),
        ("fading", 0, 2, 0),
        ("one day", 0, 4, 4),
        ("one day", 50, 4, 4),
    ]


def test_forecast_uses_full_history_and_is_robust_to_date_outlier(spark):
    def forecast_total(early_volume: int, *extra_ages: int) -> float:
        ages = spark.range(1, 401).selectExpr(
            f"explode(array_repeat(int(id), IF(id > 300, {early_volume}, 100))) AS age"
        )
        ledger = ages.union(
            spark.createDataFrame(list(zip(extra_ages)), "age int")
        ).selectExpr("'feed' AS fuente", f"date_sub(DATE '{MAY}', age) AS tx_time")
        return sum(values(brand_costs.forecast_volume(ledger, MAY), "forecast_rows"))

    assert forecast_total(100) == pytest.approx(2800)
    assert forecast_total(1) > 2850
    assert forecast_total(100, 20_000) == pytest.approx(2800, rel=0.2)


def test_holdout_targets_are_estimated_accurately_without_leakage(spark, medium_data):
    tables = Tables(spark, medium_data)
    settlements = tables.read("settlements")
    targets = tables.read("objetivos")
    estimates = estimate_targets(settlements, targets, JUNE)
    accuracy_expr = (
        "avg(int(abs(estimated_target - valid_target) <= 0.3 * valid_target))"
    )
    assert estimates.selectExpr(accuracy_expr).first()[0] > 0.65

    train_targets = targets.join(estimates, "id", "left_anti")
    assert values(
        estimate_targets(settlements, train_targets, JUNE), "id", "estimated_target"
    ) == approx_rows(values(estimates, "id", "estimated_target"))


def test_target_estimate_without_history_is_the_lowest_valid_target(inputs):
    settlements = inputs.add(
        "settlements", {"merchant_id": None, "product_category": None}
    )
    estimates = estimate_targets(
        settlements, inputs.add("objetivos", {"objetivo": 0.5}), JUNE
    )
    assert values(estimates) == [(1, None, 1)]
