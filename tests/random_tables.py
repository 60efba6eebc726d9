"""Generate random low-cardinality tables with frequent ties, key collisions and boundary values.

All IDs, labels and files are synthetic.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.datasets import NON_NULL_COLUMNS
from tillproof.sources.schemas import INPUT_TABLE_SCHEMAS, RATE_RECORD_SCHEMA

# These two characters sort in opposite orders by code point and by UTF-16 code unit.
WIDE = "\N{FULLWIDTH TILDE}"
ASTRAL = "\N{GRINNING FACE}"

DAYS = [
    datetime(2024, 12, 30) + timedelta(days=offset)
    for offset in (
        *range(7),
        *range(31, 35),
        121,
        122,
        123,
        152,
        153,
        154,
        168,
        *range(171, 176),
    )
]
TIMES = [timedelta(minutes=minutes) for minutes in (0, 15, 60, 720)]
TIMES.append(timedelta(days=1, microseconds=-1))
AMOUNTS = "0 0.01 0.5 -0.5 0.60 0.99 1 5 100 -100 500 1234.56 1500 -2500 999999999999.99".split()
MERCHANTS = ["99999999-9", "22222222-2", "11111111-K", "11.111.111-1", "6-k", "1", ""]
MERCHANTS += [f"{WIDE}-1", f"{ASTRAL}-1"]

COLUMN_VALUES = {
    "id": range(-20, 900),
    "transaction_code": ["", *(f"T{number}" for number in range(300))],
    "transaction_id": range(-5, 250),
    "merchant_id": [*MERCHANTS, "11111111-1", "11111111-1"],
    "rut_comercio": [*MERCHANTS, "unknown"],
    "store_id": [str(number) for number in range(100_000, 140_000)],
    "transaction_type": [
        "VENTA",
        "VENTA_CUOTAS",
        "ANULACION_TIPO_A",
        "ANULACION_PARCIAL",
        "venta",
    ],
    "card_brand": ["VISA", "VISA", "AMEX", ""],
    "issuer_name": ["999999-BCO_X", "999999-BCO_GENERICO", "other"],
    "product_category": ["CREDITO", "CREDITO", "INTERNACIONAL"],
    "is_installment": [0, 1, 1, 2],
    "variable_fee_rate": ["0", "0.01", "0.0145", "0.0175", "-0.01", "0.000001"],
    "fixed_fee_rate": ["0", "0.000351"],
    "applied_exchange_rate": ["1", "41204.335555"],
    "card_present_flag": ["Si", "No", "Si", "No", "Sí", ""],
    "mcc_code": ["0", "5411", "5411", "-1", "00"],
    "transaction_origin": ["-", "Nacional", "Internacional", "*", ""],
    "fee_percentage": ["1.45", "1", "0"],
    "fuente": ["RECHAZOS", "CHECKIN", "ADQ", "rechazos", ""],
    "clasificacion_final": ["Clasificación Correcta Esperada", "other", ""],
    "segmentacion_final": ["SEGMENTO X", "other"],
    "segmentacion_final_general": ["GENERAL", "other"],
    "merchant_identifier": ["11111111", "99999999", "22222222", WIDE, ASTRAL],
    "start_date": [
        "2024-12-30",
        "2025-01-02",
        "2025-01-04",
        "2025-06-01",
        "2025-02-30",
        "inf",
    ],
    "end_date": ["inf", "INF", "2025-01-01", "2025-01-03", "2025-05-31", "9999-12-31"],
    "fee_card_present": ["1.45", "1.4500", "1,45", "0", "-1"],
    "fee_card_not_present": ["1.75", "1", "none"],
    "file_path": [f"{WIDE}.csv", f"{WIDE}.csv", f"{ASTRAL}.CSV", "draft.csv.tmp"],
    "modified_at": [DAYS[2], DAYS[8], DAYS[15]],
    "year_no": [2024, 2025, 2025],
    "week_no": [0, 22, 23, 24, 25, 25, 52],
    "measure_name": [
        "SUMA -12",
        "SUMA Ult. 3",
        "SUMA Ult. 52",
        "SUMA -3 YTD",
        "SUMA",
        "PROM 52",
    ],
    "cell_value": [0.0, -0.0, 1.0, float("nan"), float("inf")],
}
ROW_COUNTS = {
    "settlements": 1500,
    "transaction_facts": 330,
    "segmentacion": 25,
    "lista_comercios": 5,
}
EDGE_CASE_FIELDS = [
    "",
    " ",
    '"',
    "\\",
    'a,"b"\r\n',
    "\N{BYTE ORDER MARK}",
    "\N{LINE SEPARATOR}",
]


def write_random_tables(reference_dir: Path, output_dir: Path, seed: int = 0) -> str:
    """Write random data for every input table, using the Parquet schemas in ``reference_dir``."""
    rng = random.Random(seed)
    for table in INPUT_TABLE_SCHEMAS:
        schema = pq.read_schema(reference_dir / f"{table}.parquet")
        rows = [
            {field.name: _random_value(rng, field) for field in schema}
            | _generate_key_values(rng, table, n)
            for n in range(ROW_COUNTS.get(table, 600))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def _random_value(rng: random.Random, field: pa.Field) -> object:
    if field.name not in NON_NULL_COLUMNS and rng.random() < 0.05:
        return None
    if pa.types.is_decimal(field.type):
        return Decimal(rng.choice(COLUMN_VALUES.get(field.name, AMOUNTS)))
    if field.name in COLUMN_VALUES:
        return rng.choice(COLUMN_VALUES[field.name])
    if pa.types.is_timestamp(field.type):
        return rng.choice(DAYS) + rng.choice(TIMES)
    return rng.choice(
        [0, 1, -1, 7] if pa.types.is_integer(field.type) else ["A", "A ", ""]
    )


def _generate_key_values(rng: random.Random, table: str, row_index: int) -> dict:
    """Return column overrides for tables that require a unique key per row."""
    if table == "weekly_report":
        return {"row_no": row_index}
    if table == "landing_files":
        folder = rng.choice(["a", "a/deep", row_index])
        prefix = rng.choice([WIDE, ASTRAL, "_"])
        path = f"propuestas/{folder}/{prefix}{row_index}.{rng.choice(['csv', 'CsV', 'txt'])}"
        return {"file_path": path, "content": _random_upload(rng).encode()}
    return {}


def _random_upload(rng: random.Random) -> str:
    def format_csv_field(field: str) -> str:
        if rng.random() < 0.3 or set(field) & set(',"\r\n'):
            return '"' + field.replace('"', '""') + '"'
        return field

    header = rng.sample([*RATE_RECORD_SCHEMA, "fuente"], rng.choice([8, 9, 9, 9]))
    records = [header]
    for _ in range(rng.randrange(4)):
        columns = [*header, "fuente"][: rng.choice([len(header)] * 5 + [1, 3, 10])]
        choices = (
            COLUMN_VALUES[column] if rng.random() < 0.9 else EDGE_CASE_FIELDS
            for column in columns
        )
        records.append([rng.choice(options) for options in choices])
    line_end = rng.choice(["\n", "\r\n", "\n\n"])
    body = line_end.join(",".join(map(format_csv_field, record)) for record in records)
    prefix = rng.choice(["", "\N{BYTE ORDER MARK}", line_end])
    suffix = rng.choice(["", line_end])
    return prefix + body + suffix
