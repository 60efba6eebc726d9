"""CSV utilities for directory snapshots, raw uploads and spreadsheet exports."""

import posixpath
import re

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillproof.operators.layouts import Schema, to_ddl
from tillproof.sources.filesystem import (
    Folder,
    generate_staging_name,
    escape_glob,
    is_hidden,
)
from tillproof.sources.scratch import create_scratch_dir

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_PART_FILE_PATTERN = re.compile(r"/part-[0-9]{5,}-[^/]*$")

# One field: an optional quoted part, then anything up to a comma or a line end. The quantifiers
# are possessive, so matching takes linear time and constant stack on fields of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def read_latest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the most recently modified ``.csv`` under ``folder``, with a header and string columns.

    Quoted fields may contain line breaks, so files are not splittable. A ``.csv`` directory of
    part files, as written by :func:`publish_csv`, counts as one file and is read in parallel.
    """
    readable_path = latest_path = _find_latest_csv(Folder(spark, folder))
    # Spark's CSV reader skips hidden files and expands glob characters even when they are escaped.
    if (
        is_hidden(posixpath.basename(latest_path))
        or escape_glob(latest_path) != latest_path
    ):
        readable_path = Folder(spark, create_scratch_dir(spark, "csv")).copy_in(
            latest_path, "copy.csv"
        )
    path = escape_glob(readable_path)
    # The CSV reader would silently replace invalid bytes, so affected join keys would never match.
    if not spark.read.text(path).filter("NOT is_valid_utf8(value)").isEmpty():
        raise ValueError(f"{latest_path} is not UTF-8")
    # With a null sentinel that never occurs, a blank field is null and "" stays an empty string.
    return spark.read.csv(path, header=True, escape='"', nullValue="\0", multiLine=True)


def publish_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Atomically publish a ``.csv`` directory so :func:`read_latest_csv` sees no partial writes."""
    target_dir = Folder(rows.sparkSession, folder)
    staging_dir = generate_staging_name()
    _create_csv_writer(rows).csv(f"{target_dir.path}/{staging_dir}")
    target_dir.rename(staging_dir, name)


def write_spreadsheet_csv(rows: DataFrame, path: str) -> None:
    """Write a new directory of UTF-8 files, each starting with a byte-order mark (BOM) and header.

    The BOM lets spreadsheet programs decode accents. Empty input produces one header-only file.
    """
    first_col = rows.columns[0]
    _create_csv_writer(
        rows.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
    ).csv(path, emptyValue="")


def read_spreadsheet_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the output of :func:`write_spreadsheet_csv`. Empty strings are read as null."""
    reader = spark.read.schema(to_ddl(schema))
    return reader.csv(
        path, header=True, escape='"', multiLine=True, lineSep="\n", mode="FAILFAST"
    )


def split_records(text_expr: str) -> Column:
    """Split CSV text into non-empty records, stripping one leading byte-order mark.

    Spark's CSV reader applies one header to all files and does not expose record numbers, so
    uploads that each have their own header are parsed with SQL expressions instead.
    """
    body_expr = f"substr({text_expr}, CASE WHEN startswith({text_expr}, '{BYTE_ORDER_MARK}') THEN 2 ELSE 1 END)"
    return F.expr(
        f"array_remove(regexp_extract_all({body_expr}, r'{_RECORD_PATTERN}', 1), '')"
    )


def first_record(text_expr: str) -> Column:
    """Extract the first record of :func:`split_records`, or null, without parsing the rest."""
    pattern = rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+{_RECORD_PATTERN}"
    return F.expr(f"nullif(regexp_extract({text_expr}, r'{pattern}', 1), '')")


def split_fields(record_expr: str) -> Column:
    """Split a CSV record into fields and unquote them."""
    return F.expr(f"""transform(
              regexp_extract_all(concat({record_expr}, ','), r'({_FIELD_PATTERN}),', 1),
              field -> CASE WHEN field LIKE '"%"'
                            THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                            ELSE field END)""")


def _create_csv_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=1_000_000,
    )


def _find_latest_csv(folder: Folder) -> str:
    """Find the latest CSV. Spark's listing omits empty and hidden files, risking a stale result."""
    files = (
        (-file.modified, _PART_FILE_PATTERN.sub("", file.path))
        for file in folder.walk()
    )
    _, latest_path = min(
        (file for file in files if file[1].lower().endswith(".csv")), default=(0, None)
    )
    if latest_path is None:
        raise FileNotFoundError(f"there is no CSV file under {folder.path}")
    return latest_path
