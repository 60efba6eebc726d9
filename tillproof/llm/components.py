"""Group near-duplicates by the connected components of their verified links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.operators.joins import splittable_join


def assign_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined = splittable_join(df, roots, "node", "left")
    return joined.withColumn("component", F.coalesce("parent", "node")).drop("parent")


def with_component_id(df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` in each row's ``component``."""
    min_ids = df.groupBy("component").agg(F.min("id").alias("component_id"))
    return splittable_join(df, min_ids, "component")
