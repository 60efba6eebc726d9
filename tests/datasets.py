"""Helpers for copying the sample tables and comparing Spark results with DuckDB."""

import csv
import io
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tillproof.queries import catalogue
from tillproof.sources.schemas import INPUT_TABLE_SCHEMAS

NON_NULL_COLUMNS = {
    "id",
    "fecha_carga",
    "file_path",
    "modified_at",
    "measure_name",
    "row_no",
    "content",
}
TABLES_WITHOUT_DUPLICATES = {"weekly_report", "landing_files"}

# Synthetic test values as {column: {SQL expression: N}}, each injected into about 1 in N rows.
INJECTED_VALUES = {
    "merchant_id": {"'11111111-1'": 3, "''": 97, "'7'": 89},
    "store_id": {"'shared'": 41},
    "transaction_code": {"'TX-REPEATED'": 53},
    "transaction_id": {"42": 11},
    "id": {"-7": 61},
    "card_brand": {"''": 83, "' VISA'": 79},
    "transaction_type": {"'VENTA \"á\", \\' || chr(13) || chr(10) || ' '": 43},
    "gross_amount": {"0": 73, "9999999999999.99": 211},
    "variable_fee_rate": {"0.012345": 29},
    "applied_exchange_rate": {"40000": 31},
    "transaction_date": {"TIMESTAMP '2025-04-05 23:30:00'": 67},
    "tx_fecha_hora": {"TIMESTAMP '2025-09-07 00:30:00'": 19},
    "fuente": {"'a/b=c%'": 37},
}


def write_dirty_copy(source: Path, target: Path) -> str:
    """Write reordered copies of the tables with extra nulls, duplicates, skew and edge cases."""
    for table, schema in INPUT_TABLE_SCHEMAS.items():
        columns = []
        for name, data_type in schema.items():
            injections = (
                {} if name in NON_NULL_COLUMNS else {"NULL": 47}
            ) | INJECTED_VALUES.get(name, {})
            cases = (
                f"WHEN mod(hash(n::varchar || '{name}'), {modulus}) = 0 THEN {value}"
                for value, modulus in injections.items()
            )
            expr = f"CASE {' '.join(cases)} ELSE {name} END" if injections else name
            columns.append(f"({expr})::{data_type.removesuffix('_ntz')} AS {name}")
        copies = (
            "1"
            if table in TABLES_WITHOUT_DUPLICATES
            else "if(mod(hash(n), 17) = 0, 2, 1)"
        )
        duckdb.sql(f"""COPY (SELECT {", ".join(columns)}
                      FROM (SELECT *, unnest(range({copies})) AS copy
                            FROM (SELECT *, row_number() OVER () AS n
                                  FROM '{source}/{table}.parquet'))
                      ORDER BY hash(n, copy)) TO '{target}/{table}.parquet'""")
    return str(target)


def write_empty_copy(source: Path, target: Path) -> str:
    """Write empty copies of the tables, keeping the rate card rows because the audit needs them."""
    for table in INPUT_TABLE_SCHEMAS:
        query = f"SELECT * FROM '{source}/{table}.parquet' WHERE {table == 'rate_card'}"
        duckdb.sql(f"COPY ({query}) TO '{target}/{table}.parquet'")
    return str(target)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB with views of the tables and of the uploads parsed by Python's ``csv``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*" if path.is_dir() else str(path)
        ).create_view(path.stem)
    if Path(data_dir, "landing_files.parquet").exists():
        uploads_sql = (
            "SELECT file_path, content FROM landing_files WHERE file_path ILIKE '%.csv'"
        )
        parsed = [
            {"file_path": path, "records": _parse_csv_records(content)}
            for path, content in connection.sql(uploads_sql).fetchall()
        ]
        schema = pa.schema(
            {"file_path": pa.string(), "records": pa.list_(pa.list_(pa.string()))}
        )
        connection.register("parsed_csv", pa.Table.from_pylist(parsed, schema))
    return connection


def assert_matches_sql(df: DataFrame, sql_name: str, data_dir: str) -> int:
    """Assert that the schema and rows match the named reference SQL; return the row count."""
    reference = connect_duckdb(data_dir).sql(catalogue.sql(sql_name))
    assert reference.columns == df.columns
    assert reference.types == [
        duckdb.dtype(dtype.removesuffix("_ntz")) for _, dtype in df.dtypes
    ]
    actual = [tuple(row) for row in df.collect()]
    expected = reference.fetchall()
    if "double" in dict(df.dtypes).values():
        assert _sort_rows(actual) == approx_rows(_sort_rows(expected))
    else:
        assert Counter(actual) == Counter(expected)
    return len(actual)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) as sorted tuples, or as scalars for a single column."""
    rows = [tuple(row) for row in df.selectExpr(*columns or "*").collect()]
    return [row[0] if len(row) == 1 else row for row in _sort_rows(rows)]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def corrupt_parquet_data(file: Path) -> None:
    """Deliberately corrupt all but the footer of a Parquet file, so that reading a row fails."""
    content = file.read_bytes()
    footer_size = 8 + int.from_bytes(content[-8:-4], "little")
    file.write_bytes(
        content[:4].ljust(len(content) - footer_size, b"\xff") + content[-footer_size:]
    )


def approx_rows(rows: list[tuple]) -> list[tuple]:
    """Wrap the floats in each row in ``pytest.approx``; other values still compare exactly."""
    return [
        tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in rows
    ]


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _parse_csv_records(content: bytes) -> list[list[str]] | None:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]
