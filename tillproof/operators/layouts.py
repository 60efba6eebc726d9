"""Helpers for declaring, validating and conforming to schemas."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Schema = dict[str, str]
"""Ordered mapping of column names to SQL types."""


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(
    df: DataFrame, required_cols: Iterable[str], input_name: str
) -> None:
    """Raise :class:`MissingColumnsError` listing any ``required_cols`` missing from ``df``."""
    missing_cols = sorted(set(required_cols) - set(df.columns))
    if missing_cols:
        raise MissingColumnsError(
            f"{input_name} lacks required columns: {', '.join(missing_cols)}"
        )


def conform_to_schema(
    df: DataFrame, schema: Schema, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select exactly the schema's columns, in order, and cast them to its types.

    Columns missing from ``df`` are filled from ``defaults``; nulls in existing columns are kept.
    """
    actual_schema = dict(df.dtypes)
    if list(actual_schema.items()) == list(schema.items()):
        return df
    default_cols = {
        name: F.lit(value)
        for name, value in (defaults or {}).items()
        if name not in actual_schema
    }
    padded_df = df.withColumns(default_cols) if default_cols else df
    return padded_df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literal values."""
    literals = (F.lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*literals)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    result_df, *other_dfs = dfs
    for df in other_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df
