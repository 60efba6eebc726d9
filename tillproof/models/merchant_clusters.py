"""Cluster merchants by payment behaviour to cross-check the segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.measures import named_exprs
from tillproof.plans.fee_charges import IS_SALE
from tillproof.sources.scratch import materialize

# Each feature is the mean of its expression over a merchant's sales.
FEATURES = {
    "log_amount": "ln(gross_amount)",
    "credit_share": "int(product_category <=> 'CREDITO')",
    "installment_share": "int(is_installment <=> 1)",
    "remote_share": "int(card_present_flag <=> 'No')",
    "foreign_share": "int(category <=> 'INTERNACIONAL')",
}

# A standard deviation below this threshold is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-12


def build_payment_profiles(charges: DataFrame, min_sales: int = 10) -> DataFrame:
    """Compute :data:`FEATURES` for each merchant with at least ``min_sales`` sales."""
    mean_exprs = {
        name: f"sum({expr} * copies) / sum(copies)" for name, expr in FEATURES.items()
    }
    return (
        charges.filter(f"{IS_SALE} AND gross_amount > 0 AND merchant_id IS NOT NULL")
        .groupBy("merchant_id")
        .agg(*named_exprs(**mean_exprs, sales="sum(copies)"))
        .filter(f"sales >= {min_sales:d}")
        .drop("sales")
    )


def assign_clusters(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add ``cluster_no`` from k-means on the standardised features."""
    profiles = materialize(profiles, "payment-profiles")
    feature_stats = profiles.agg(
        *named_exprs(
            **{name: f"struct(avg({name}), stddev_pop({name}))" for name in FEATURES}
        )
    ).first()
    scaled_features = [
        f"({name} - ({mean!r}D)) / {stddev!r}D"
        for name, (mean, stddev) in feature_stats.asDict().items()
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_no", F.lit(0))
    feature_vectors = profiles.withColumn(
        "features", array_to_vector(F.array(*map(F.expr, scaled_features)))
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_no"
    )
    return k_means.fit(feature_vectors).transform(feature_vectors).drop("features")
