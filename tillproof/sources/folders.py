"""Read directories into DataFrames with one row per file."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillproof.operators.layouts import union_by_name
from tillproof.sources.filesystem import Folder, escape_glob, is_hidden
from tillproof.sources.scratch import create_scratch_dir

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_UPLOAD_SUFFIXES = (".csv", ".xlsx")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read files as ``file_path``, ``modified_at`` (UTC) and ``content``.

    All CSV files and workbooks are included. Spark's listing skips empty and hidden ones, so
    those are listed separately and read from temporary copies with non-hidden names.
    """
    source_dir = Folder(spark, folder)
    skipped_files = [
        file
        for file in source_dir.walk()
        if file.path.lower().endswith(_UPLOAD_SUFFIXES)
        and (not file.size or is_hidden(file.name))
    ]
    visible_df = read_visible_files(spark.read, folder)
    if not skipped_files:
        return visible_df
    scratch_dir = Folder(spark, create_scratch_dir(spark, "uploads"))
    for index, file in enumerate(skipped_files):
        scratch_dir.copy_in(file.path, str(index))
    metadata_df = spark.createDataFrame(
        [
            (
                str(index),
                file.path,
                datetime(1970, 1, 1) + timedelta(milliseconds=file.modified),
            )
            for index, file in enumerate(skipped_files)
        ],
        "copy string, file_path string, modified_at timestamp_ntz",
    )
    content_df = read_visible_files(spark.read, scratch_dir.path).selectExpr(
        "substring_index(file_path, '/', -1) AS copy", "content"
    )
    skipped_df = metadata_df.join(content_df, "copy", "left").drop("copy")
    return union_by_name(
        visible_df, skipped_df.withColumn("content", F.expr("coalesce(content, X'')"))
    )


def read_visible_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read the files Spark lists, as a batch or stream, with the schema of :func:`read_folder`.

    Spark skips empty files and names that start with ``_`` or ``.``.
    """
    files_df = reader.load(
        escape_glob(folder), "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "path AS file_path",
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(modificationTime) * INTERVAL 1 MICROSECOND"
        " AS modified_at",
        "content",
    )


def has_suffix(suffix: str) -> Column:
    """Check whether ``file_path`` ends with the suffix, ignoring case."""
    return F.endswith(F.expr("lower(file_path)"), F.lit(suffix.lower()))


def get_latest_file(files_df: DataFrame, suffix: str) -> DataFrame:
    """Return the last modified file with the suffix, if any, breaking ties by ascending path."""
    candidates_df = files_df.filter(has_suffix(suffix)).select(
        "file_path", "modified_at"
    )
    return candidates_df.orderBy(F.desc("modified_at"), "file_path").limit(1)
