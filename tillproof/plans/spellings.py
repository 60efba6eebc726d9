"""Detect malformed IDs and label variants that the audits' exact string matching would miss."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.functions.identifiers import check_digit, clean_tax_id, tax_id_body
from tillproof.functions.measures import named_exprs
from tillproof.operators.layouts import union_by_name


def validate_tax_ids(ids_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Normalize and validate each distinct tax ID. Each input must have exactly one column."""
    ids = union_by_name(
        *(
            df.toDF("raw_id").dropna().withColumn("source_table", F.lit(table_name))
            for table_name, df in ids_by_table.items()
        )
    )
    return (
        ids.groupBy("source_table", "raw_id")
        .agg(*named_exprs(row_count="count(*)"))
        .withColumn("clean_id", clean_tax_id("raw_id"))
        .withColumn("body", tax_id_body("clean_id"))
        .withColumn("right_digit", check_digit("body"))
        .selectExpr(
            "source_table",
            "raw_id",
            "clean_id",
            """CASE WHEN clean_id IS NULL THEN 'malformed'
                    WHEN right(clean_id, 1) <> right_digit THEN 'bad_check_digit'
                    WHEN clean_id <> raw_id THEN 'reformatted'
                    ELSE 'ok' END AS status""",
            "row_count",
        )
    )


def find_label_variants(labels_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Find case, accent or spacing variants of each label's most frequent spelling per column."""
    labels = union_by_name(
        *(
            df.unpivot([], df.columns, "column_name", "label").withColumn(
                "source_table", F.lit(table_name)
            )
            for table_name, df in labels_by_table.items()
        )
    )
    normalized_label = r"regexp_replace(translate(lower(label), 'áéíóúüñ', 'aeiouun'), r'[\p{M}\p{Z}]', '')"
    most_frequent_label = f"""first(label) OVER (PARTITION BY source_table, column_name, {normalized_label}
                                       ORDER BY row_count DESC, label)"""
    return (
        labels.filter("label IS NOT NULL")
        .groupBy("source_table", "column_name", "label")
        .agg(*named_exprs(row_count="count(*)"))
        .selectExpr("*", f"{most_frequent_label} AS usual_label")
        .filter("label <> usual_label")
    )
