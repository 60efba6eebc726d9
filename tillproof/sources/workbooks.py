"""Decode weekly report workbooks on the executors and unpivot them into one row per cell."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillproof.operators.layouts import Schema, to_ddl
from tillproof.sources import xlsx
from tillproof.sources.folders import has_suffix

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

SHEET_BLOCKS_SCHEMA: Schema = {
    "file_path": "string",
    "problem": "string",
    "measures": "array<string>",
    "first_row_no": "int",
    "grid": "array<array<double>>",
}

UNREADABLE_WORKBOOKS_SCHEMA: Schema = {"file_path": "string", "reason": "string"}


def read_sheets(files_df: DataFrame) -> DataFrame:
    """Read the first sheet of every ``.xlsx`` in ``files_df`` as size-limited blocks of rows.

    Every workbook produces at least one block; an unreadable one produces a block with ``problem``
    set. Decoding costs far more than shuffling the compressed bytes, so the files are first
    repartitioned across all cores.
    """
    workbooks_df = files_df.filter(has_suffix(".xlsx")).select("file_path", "content")
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = workbooks_df.repartition(
        max(parallelism, workbooks_df.rdd.getNumPartitions()), "file_path"
    )
    return repartitioned_df.mapInArrow(
        xlsx.decode_workbooks, to_ddl(SHEET_BLOCKS_SCHEMA)
    )


def explode_sheet_cells(sheets_df: DataFrame) -> DataFrame:
    """Return one row per file, data row and measure. Blank and text cells have a null value."""
    rows_df = sheets_df.selectExpr(
        "file_path",
        "measures",
        "first_row_no",
        "posexplode(grid) AS (row_offset, cells)",
    )
    cells_df = rows_df.selectExpr(
        "file_path",
        "first_row_no + row_offset AS row_no",
        f"{_build_int_cast_expr('cells[0]')} AS year_no",
        f"{_build_int_cast_expr('cells[1]')} AS week_no",
        "inline(arrays_zip(measures, slice(cells, 3, size(measures))))"
        " AS (measure_name, cell_value)",
    )
    return cells_df.withColumn("cell_value", F.expr("nanvl(cell_value, NULL)"))


def get_unreadable_workbooks(sheets_df: DataFrame) -> DataFrame:
    """Return the path and failure reason of each workbook that could not be decoded."""
    return sheets_df.filter("problem IS NOT NULL").selectExpr(
        "file_path", "problem AS reason"
    )


def _build_int_cast_expr(cell_expr: str) -> str:
    return f"CASE WHEN {cell_expr} = rint({cell_expr}) THEN try_cast({cell_expr} AS int) END"
