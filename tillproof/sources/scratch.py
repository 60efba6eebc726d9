"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillproof.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temp_dir_by_df: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_scoped_temp_dirs: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_block")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory under ``spark.checkpoint.dir``, deleted on application exit."""
    return _create_temp_dir(spark, label).path


def materialize(
    rows: DataFrame, label: str, replacing: DataFrame | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch directory and return a DataFrame backed by those files.

    Unlike caching, this truncates the lineage and gives the optimizer accurate size statistics.
    In a loop, pass the previous result as ``replacing`` to release it after the write.
    """
    spark = rows.sparkSession
    temp_dir = _create_temp_dir(spark, label)
    rows.write.mode("append").parquet(temp_dir.path)
    materialized_df = spark.read.schema(rows.schema).parquet(temp_dir.path)
    _temp_dir_by_df[materialized_df] = temp_dir
    if replacing is not None:
        release(replacing)
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result. No-op for any other DataFrame."""
    if temp_dir := _temp_dir_by_df.pop(materialized_df, None):
        temp_dir.remove()


@contextmanager
def short_lived_folders() -> Iterator[None]:
    """Delete the scratch directories created within the context when it exits."""
    temp_dirs = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_temp_dir(spark: SparkSession, label: str) -> TemporaryFolder:
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    temp_dir = TemporaryFolder(spark, base_dir, f"tillproof-{label}")
    _scoped_temp_dirs.get([]).append(temp_dir)
    return temp_dir
