"""Per-merchant metrics: activity, margin, fee and amount outliers, and the audit scorecard."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.dates import month_label
from tillproof.functions.measures import named_exprs, sums_or_zero, cast_columns
from tillproof.functions.money import (
    TOTAL_TYPE,
    UNROUNDED_TYPE,
    WHOLE_AMOUNT_TYPE,
    net_of_tax,
)
from tillproof.operators.graphs import find_nearest_seeds
from tillproof.operators.joins import splittable_join
from tillproof.operators.layouts import union_by_name
from tillproof.operators.sequences import (
    CUMULATIVE_FRAME,
    count_daily_distinct,
    with_lower_median,
)
from tillproof.plans.cost_feeds import SALES
from tillproof.plans.fee_charges import IS_SALE
from tillproof.plans.settlement_controls import current_versions
from tillproof.plans.targets import CAUSES
from tillproof.sources.schemas import SETTLEMENT_DAY_EXPR
from tillproof.sources.scratch import materialize

# Retains amounts exactly on a clipping bound despite floating-point rounding.
_CLIPPING_TOLERANCE = 1e-10


def compute_month_to_date(settlements: DataFrame) -> DataFrame:
    """Compute daily and month-to-date transactions, sales and net commission per merchant."""
    valid_settlements = settlements.dropna(subset=["merchant_id", "settlement_date"])
    daily_totals = count_daily_distinct(
        valid_settlements.selectExpr("*", f"{SETTLEMENT_DAY_EXPR} AS settlement_day"),
        ["merchant_id"],
        "settlement_day",
        "transaction_code",
        {"sales": F.col("gross_amount"), "fee": net_of_tax("commission_amount")},
    )
    month_window = "PARTITION BY merchant_id, trunc(settlement_day, 'month') ORDER BY settlement_day"
    mtd_sum = f"coalesce(sum({{}}) OVER ({month_window} {CUMULATIVE_FRAME}), 0)".format
    return daily_totals.select(
        "merchant_id",
        "settlement_day",
        *named_exprs(trx_count="items"),
        *cast_columns(TOTAL_TYPE, sales_volume="coalesce(sales, 0)"),
        *cast_columns(WHOLE_AMOUNT_TYPE, total_fee="coalesce(fee, 0)"),
        *named_exprs(trx_count_mtd=mtd_sum("new_items")),
        *cast_columns(TOTAL_TYPE, sales_volume_mtd=mtd_sum("sales")),
        *cast_columns(WHOLE_AMOUNT_TYPE, total_fee_mtd=mtd_sum("fee")),
    )


def compute_monthly_margin(
    settlements: DataFrame, brand_costs: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compare each merchant's monthly margin (net commission less brand costs) with its total target."""
    latest_settlements = current_versions(
        settlements,
        "merchant_id",
        "transaction_date",
        "gross_amount",
        "commission_amount",
    ).dropna(subset=["merchant_id", "transaction_date"])
    costs_by_id = brand_costs.groupBy("id").agg(
        *sums_or_zero(TOTAL_TYPE, brand_cost=SALES.total_cost)
    )
    targets_by_id = targets.groupBy("id").agg(
        *sums_or_zero(TOTAL_TYPE, target_margin="objetivo")
    )
    # All three have one row per id and are already partitioned by it, so the joins need no shuffle.
    return (
        latest_settlements.join(costs_by_id, "id", "left")
        .join(targets_by_id, "id", "left")
        .withColumn("net_commission", net_of_tax("commission_amount"))
        .groupBy(
            "merchant_id",
            *named_exprs(periodo="trunc(CAST(transaction_date AS date), 'month')"),
        )
        .agg(
            *sums_or_zero(TOTAL_TYPE, sales_volume="gross_amount"),
            *sums_or_zero(WHOLE_AMOUNT_TYPE, "net_commission"),
            *sums_or_zero(TOTAL_TYPE, "brand_cost", "target_margin"),
        )
        .withColumn("periodo", month_label("periodo"))
        .select("*", *cast_columns(TOTAL_TYPE, margin="net_commission - brand_cost"))
        .selectExpr("*", "margin < target_margin AS below_target")
    )


def detect_fee_anomalies(
    settlements: DataFrame,
    min_days: int = 10,
    min_deviation_bp: int = 10,
    mad_multiplier: int = 5,
) -> DataFrame:
    """Find days on which a merchant's effective fee, in basis points, is far from its median.

    The threshold uses the median absolute deviation (MAD), which is robust to the anomalies.
    """
    valid_settlements = settlements.filter("gross_amount > 0").dropna(
        subset=["merchant_id", "transaction_date", "commission_amount"]
    )
    daily_fees = (
        valid_settlements.groupBy(
            "merchant_id", *named_exprs(trx_date="CAST(transaction_date AS date)")
        )
        .agg(*sums_or_zero(TOTAL_TYPE, fee="commission_amount", sales="gross_amount"))
        .selectExpr(
            "merchant_id",
            "trx_date",
            "(20000 * fee + IF(fee < 0, -sales, sales)) div (2 * sales) AS fee_bp",
            "count(*) OVER (PARTITION BY merchant_id) AS days",
        )
        .filter(f"days >= {min_days:d}")
    )
    deviations = with_lower_median(
        daily_fees, "merchant_id", "fee_bp", "median_bp"
    ).selectExpr("*", "abs(fee_bp - median_bp) AS distance")
    return (
        with_lower_median(deviations, "merchant_id", "distance", "spread_bp")
        .filter(
            f"distance > {min_deviation_bp:d} AND distance > {mad_multiplier:d} * spread_bp"
        )
        .drop("days", "distance")
    )


def compute_amount_baselines(
    settlements: DataFrame, min_sales: int = 30, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each merchant's range of sale amounts by iterative sigma clipping on a log scale.

    The settlements are read once. Each iteration materializes only the retained amounts of
    merchants that still had outliers, so the data shrinks as merchants converge.
    """
    sales = settlements.filter(
        f"{IS_SALE} AND gross_amount > 0 AND merchant_id IS NOT NULL"
    ).select("merchant_id", "gross_amount", *cast_columns("bigint", sale_rows="NULL"))
    max_deviation = f"{num_stddevs * (1 + _CLIPPING_TOLERANCE)!r}D * stddev_pop(size)"

    def compute_stats(df: DataFrame) -> DataFrame:
        log_amounts = df.withColumn("size", F.ln("gross_amount"))
        return log_amounts.groupBy("merchant_id").agg(
            *named_exprs(
                sale_rows="coalesce(max(sale_rows), count(*))",
                kept_rows="count(*)",
                lowest_kept="min(gross_amount)",
                highest_kept="max(gross_amount)",
                typical_amount="exp(avg(size))",
                low=f"avg(size) - {max_deviation}",
                high=f"avg(size) + {max_deviation}",
                is_final=f"""min(size) = max(size) OR (min(size) >= avg(size) - {max_deviation}
                                                   AND max(size) <= avg(size) + {max_deviation})""",
            )
        )

    retained = materialize(sales, "amounts")
    converged = []
    for iteration in count():
        stats = materialize(
            compute_stats(retained).filter(f"sale_rows >= {min_sales:d}"), "clipping"
        )
        converged.append(
            stats.filter("is_final").withColumn("rounds", F.lit(iteration))
        )
        bounds = stats.filter("NOT is_final").select(
            "merchant_id", "sale_rows", "low", "high"
        )
        if bounds.isEmpty():
            break
        in_bounds = "ln(gross_amount) >= low AND ln(gross_amount) <= high"
        clipped = splittable_join(
            retained.drop("sale_rows"), bounds, "merchant_id", "inner", in_bounds
        )
        retained = materialize(
            clipped.drop("low", "high"), "amounts", replacing=retained
        )
    return union_by_name(*converged).select(
        "merchant_id",
        "sale_rows",
        "kept_rows",
        "rounds",
        "lowest_kept",
        "highest_kept",
        "typical_amount",
    )


def compute_watch_list_distance(
    settlements: DataFrame, watch_list: DataFrame
) -> DataFrame:
    """Find each merchant's nearest watch-listed merchant reachable through shared stores."""
    seeds = watch_list.selectExpr("rut_comercio AS merchant_id")
    reachable = find_nearest_seeds(settlements, seeds, "merchant_id", "store_id")
    return reachable.withColumnRenamed("seed", "nearest_listed")


def build_scorecard(
    settlements: DataFrame,
    fee_details: DataFrame,
    fee_coverage: DataFrame,
    target_causes: DataFrame,
    misclassified: DataFrame,
) -> DataFrame:
    """Aggregate all audit findings into one row per merchant with settlements.

    The findings are unioned and grouped rather than joined, to avoid join fan-out.
    """
    findings = union_by_name(
        settlements.selectExpr("merchant_id", "1 AS settlement_rows", "gross_amount"),
        fee_details.select("merchant_id", "trx_count", "quantified_error"),
        fee_coverage.filter("status NOT IN ('audited', 'overlap')").select(
            "merchant_id", "sales_volume"
        ),
        target_causes.selectExpr(
            "id_comercio AS merchant_id", f"{' + '.join(CAUSES)} AS faults"
        ),
        misclassified.selectExpr("rut_comercio AS merchant_id", "true AS is_reported"),
    )
    return (
        findings.filter("merchant_id IS NOT NULL")
        .groupBy("merchant_id")
        .agg(
            *sums_or_zero("bigint", "settlement_rows"),
            *sums_or_zero(TOTAL_TYPE, sales_volume="gross_amount"),
            *sums_or_zero("bigint", fee_error_transactions="trx_count"),
            *sums_or_zero(UNROUNDED_TYPE, fee_error="quantified_error"),
            *sums_or_zero(TOTAL_TYPE, unaudited_sales="sales_volume"),
            *sums_or_zero("bigint", invalid_targets="faults"),
            *named_exprs(misclassified="count(is_reported) > 0"),
        )
        .filter("settlement_rows > 0")
    )
