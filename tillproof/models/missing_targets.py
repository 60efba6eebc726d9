"""Imputation of margin targets for sales without a valid target."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.dates import local_time
from tillproof.functions.measures import named_exprs
from tillproof.operators.joins import splittable_join
from tillproof.plans.fee_charges import IS_SALE
from tillproof.plans.settlement_controls import current_versions
from tillproof.plans.targets import LOWEST_VALID_TARGET
from tillproof.sources.scratch import materialize

# Groupings whose margins may differ from the mean, each fitted on the previous ones' residuals.
SEGMENTS = (
    ("product_category", "is_installment"),
    ("product_category", "issuer_name"),
    ("merchant_id", "product_category"),
)


def estimate_targets(
    settlements_df: DataFrame,
    targets_df: DataFrame,
    cutoff_date: date,
    prior_rows: int = 5,
) -> DataFrame:
    """Return an ``estimated_target`` for sales with no valid target or on or after ``cutoff_date``.

    A target is modelled as a share of the amount. The log share is initialized to its mean, then
    each of :data:`SEGMENTS` in turn adds its mean residual, smoothed with ``prior_rows`` rows of
    zero residual. Residuals are clipped so that mistyped amounts don't bias a segment.
    """
    feature_cols = sorted({name for segment in SEGMENTS for name in segment})
    sales_df = current_versions(
        settlements_df,
        "transaction_date",
        "transaction_type",
        "gross_amount",
        *feature_cols,
    ).filter(f"{IS_SALE} AND gross_amount > 0 AND transaction_date IS NOT NULL")
    valid_targets_df = (
        targets_df.filter(f"objetivo >= {LOWEST_VALID_TARGET}")
        .groupBy("id")
        .agg(*named_exprs(valid_target="max(objetivo)"))
    )
    is_past = F.col("transaction_date") < local_time(cutoff_date)
    df = sales_df.join(valid_targets_df, "id", "left").select(
        "id",
        "valid_target",
        "gross_amount",
        F.when(is_past, F.expr("ln(valid_target) - ln(gross_amount)")).alias(
            "log_share"
        ),
        *named_exprs(
            **{
                f"segment_{n}": f"xxhash64({', '.join(s)})"
                for n, s in enumerate(SEGMENTS)
            }
        ),
    )
    df = materialize(df, "sales-with-targets")
    mean_log_share = df.selectExpr("avg(log_share)").first()[0]
    df = df.withColumn("fitted", F.lit(mean_log_share).cast("double"))
    for i in range(len(SEGMENTS)):
        segment_col = f"segment_{i}"
        effect_sql = f"sum(least(greatest(log_share - fitted, -1), 1)) / (count(*) + {prior_rows:d})"
        effects_df = (
            df.filter("log_share IS NOT NULL")
            .groupBy(segment_col)
            .agg(*named_exprs(shift=effect_sql))
        )
        df = splittable_join(
            df, materialize(effects_df, "shifts"), segment_col, "left"
        ).selectExpr(
            "* EXCEPT (fitted, shift)", "fitted + coalesce(shift, 0) AS fitted"
        )
    return df.filter("log_share IS NULL").selectExpr(
        "id",
        "valid_target",
        f"greatest(gross_amount * exp(fitted), {LOWEST_VALID_TARGET}) AS estimated_target",
    )
