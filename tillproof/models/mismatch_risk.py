"""Fee mismatch risk model for transaction profiles, trained on past audits."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.measures import named_exprs, sums_or_zero
from tillproof.operators.joins import shuffled_join, splittable_join
from tillproof.plans.fee_findings import count_mismatches
from tillproof.sources.scratch import materialize

ATTRIBUTES = (
    "merchant_id",
    "mcc_code_corrected",
    "card_brand",
    "category",
    "card_present_flag",
    "is_installment",
)


def score_mismatch_risk(
    compared_df: DataFrame, cutoff_date: date, prior_rows: int = 50
) -> DataFrame:
    """Score the mismatch ``risk`` of each attribute combination seen on or after ``cutoff_date``.

    ``compared_df`` comes from :func:`~tillproof.plans.fee_audit.compare_folded`.

    The model is naive Bayes, trained on rows before the cutoff: each attribute value adds a weight
    to the base log-odds. A value's mismatch rate is smoothed with ``prior_rows`` rows at the base
    rate, so rare values have little effect and unseen values have none. The weights are kept in
    DataFrames because there is one per merchant. Each attribute is joined separately, so that the
    many profiles sharing a brand or channel do not end up in one task.
    """
    flagged_df = compared_df.withColumn("is_past", F.col("trx_date") < cutoff_date)
    profiles_df = materialize(
        count_mismatches(flagged_df, "is_past", *ATTRIBUTES), "risk-profiles"
    )
    train_df = profiles_df.filter("is_past")
    count_exprs = sums_or_zero("bigint", "compared", "mismatched")
    totals = train_df.agg(*count_exprs).first()
    base_rate = (totals.mismatched + 1) / (totals.compared + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))

    mismatches_sql = f"mismatched + {prior_rows * base_rate!r}D"
    matches_sql = f"compared - mismatched + {prior_rows * (1 - base_rate)!r}D"
    weight_sql = (
        f"ln(({mismatches_sql}) / ({matches_sql})) - ({base_log_odds!r}D) AS weight"
    )
    scored_df = profiles_df.filter("NOT is_past").selectExpr("*", "0D AS shift")
    for name in ATTRIBUTES:
        weights_df = materialize(
            train_df.groupBy(name).agg(*count_exprs).selectExpr(name, weight_sql),
            "weights",
        )
        join_fn = shuffled_join if name == "merchant_id" else splittable_join
        scored_df = join_fn(
            scored_df, weights_df, name, "left", match_nulls=True
        ).selectExpr("* EXCEPT (shift, weight)", "shift + coalesce(weight, 0) AS shift")
    risk_exprs = named_exprs(risk=f"1 / (1 + exp(-({base_log_odds!r}D + shift)))")
    return scored_df.select(*ATTRIBUTES, "compared", "mismatched", *risk_exprs)
