"""Validation of watch-listed merchants against their expected segmentation."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.dates import month_label
from tillproof.functions.measures import named_exprs, sums_or_zero
from tillproof.functions.money import TOTAL_TYPE
from tillproof.operators.joins import shuffled_join, splittable_join
from tillproof.operators.layouts import union_by_name
from tillproof.sources.schemas import SEGMENTATION_SCHEMA


@dataclass(frozen=True)
class Configuration:
    """Expected segmentation values for a watch-listed merchant."""

    clasificacion_final: str = "Clasificación Correcta Esperada"
    ceco_final: int = 0
    segmentacion_final: str = "SEGMENTO X"
    segmentacion_final_general: str = "GENERAL"


EXPECTED_CONFIG = Configuration()

_MISMATCH_COLUMNS = {
    "wrong_class": "clasificacion_final",
    "wrong_ceco": "ceco_final",
    "wrong_segment": "segmentacion_final",
    "wrong_general": "segmentacion_final_general",
}


def find_misclassified(
    segments_df: DataFrame,
    watch_list_df: DataFrame,
    expected: Configuration = EXPECTED_CONFIG,
) -> DataFrame:
    """Return distinct misclassified rows of watch-listed merchants. A null class is not flagged."""
    misclassified_df = segments_df.filter(
        F.col("clasificacion_final") != expected.clasificacion_final
    )
    distinct_df = misclassified_df.selectExpr(*SEGMENTATION_SCHEMA).distinct()
    return shuffled_join(
        distinct_df, get_distinct_merchants(watch_list_df), "rut_comercio", "left_semi"
    )


def get_distinct_merchants(df: DataFrame) -> DataFrame:
    """Return the distinct non-null merchant IDs."""
    return df.select("rut_comercio").dropna().distinct()


def count_attribute_mismatches(
    segments_df: DataFrame,
    watch_list_df: DataFrame,
    expected: Configuration = EXPECTED_CONFIG,
) -> DataFrame:
    """Count distinct mismatching rows per watch-listed merchant and attribute, including nulls."""
    mismatch_exprs = (
        F.count_if(~F.col(column).eqNullSafe(getattr(expected, column))).alias(name)
        for name, column in _MISMATCH_COLUMNS.items()
    )
    counts_df = (
        segments_df.distinct()
        .groupBy("rut_comercio")
        .agg(*named_exprs(segment_rows="count(*)"), *mismatch_exprs)
    )
    return (
        get_distinct_merchants(watch_list_df)
        .join(counts_df, "rut_comercio", "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"""CASE WHEN segment_rows = 0 THEN 'absent'
                     WHEN {" + ".join(_MISMATCH_COLUMNS)} = 0 THEN 'ok'
                     ELSE 'wrong' END AS status""",
        )
    )


def correct_segments(
    segments_df: DataFrame,
    merchants_df: DataFrame,
    expected: Configuration = EXPECTED_CONFIG,
) -> DataFrame:
    """Replace all segment rows of each merchant in ``merchants_df`` with one ``corrected`` row."""
    corrected_values = asdict(expected) | {"corrected": True}
    return union_by_name(
        splittable_join(segments_df, merchants_df, "rut_comercio", "left_anti"),
        merchants_df.withColumns(
            {name: F.lit(value) for name, value in corrected_values.items()}
        ),
    )


def compute_sales_exposure(
    misclassified_df: DataFrame, settlements_df: DataFrame
) -> DataFrame:
    """Sum sales and commission of misclassified merchants per cost centre and settlement month."""
    cost_centres_df = misclassified_df.groupBy(
        *named_exprs(merchant_id="rut_comercio")
    ).agg(*named_exprs(ceco_final="min(ceco_final)"))
    monthly_sales_df = (
        settlements_df.filter("settlement_date IS NOT NULL")
        .groupBy(
            "merchant_id",
            *named_exprs(month="trunc(CAST(settlement_date AS date), 'month')"),
        )
        .agg(
            *named_exprs(settlement_rows="count(*)"),
            *sums_or_zero(
                TOTAL_TYPE, sales_volume="gross_amount", commission="commission_amount"
            ),
        )
    )
    return (
        monthly_sales_df.join(cost_centres_df, "merchant_id")
        .groupBy("ceco_final", month_label("month").alias("periodo"))
        .agg(
            *named_exprs(merchants="count(*)"),
            *sums_or_zero("bigint", "settlement_rows"),
            *sums_or_zero(TOTAL_TYPE, "sales_volume", "commission"),
        )
    )
