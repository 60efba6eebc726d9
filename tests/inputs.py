"""Builders for small input tables defined row by row. All ids and amounts are synthetic."""

import io
import zipfile
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillproof.operators.layouts import to_ddl
from tillproof.sources.schemas import INPUT_TABLE_SCHEMAS, RATE_RECORD_SCHEMA
from tillproof.sources.tables import Tables

# Column defaults that tests can override. They describe a sale charged its contracted fee.
DEFAULT_VALUES = {
    "id": 1,
    "transaction_code": "T1",
    "settlement_date": "2025-06-10",
    "transaction_date": "2025-06-09 12:00",
    "merchant_id": "12345678-5",
    "store_id": "1",
    "transaction_type": "VENTA",
    "card_brand": "VISA",
    "issuer_name": "BANK",
    "product_category": "CREDITO",
    "is_installment": 0,
    "gross_amount": 10_000,
    "commission_amount": "172.55",
    "variable_fee_rate": "0.0145",
    "fixed_fee_rate": 0,
    "applied_exchange_rate": 1,
    "card_present_flag": "Si",
    "mcc_code": "5411",
    "transaction_origin": "Nacional",
    "file_path": "rates.csv",
    "modified_at": "2025-01-01",
    "merchant_identifier": "12345678",
    "start_date": "2025-01-01",
    "end_date": "inf",
    "fee_card_present": "1.45",
    "fee_card_not_present": "1.75",
    "tx_codigo": "T1",
    "fecha_tx": "2025-06-09",
    "tx_fecha_hora": "2025-06-09",
    "fecha_venta": "2025-06-09",
    "fecha_carga": "2025-06-10",
}


class InputTableBuilder(Tables):
    """Build input tables by appending one Parquet file per call to :meth:`add`."""

    def add(self, name: str, *rows: dict) -> DataFrame:
        """Append rows, with defaults from :data:`DEFAULT_VALUES`, and return the full table."""
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_TABLE_SCHEMAS[name])))
        assert all(row.keys() <= set(schema.names) for row in rows)
        columns = {
            field.name: [
                _coerce_value((DEFAULT_VALUES | row).get(field.name), field.type)
                for row in rows
            ]
            for field in schema
        }
        self.add_file(name, pa.table(columns, schema))
        return self.read(name)

    def add_file(self, name: str, arrow_table: pa.Table) -> None:
        table_dir = Path(self.location(name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if value is not None and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    return value


def make_proposal_row(name: str, *records: dict) -> dict:
    """Build a ``landing_files`` row for a proposed rate card, using :data:`DEFAULT_VALUES`."""
    lines = [
        RATE_RECORD_SCHEMA,
        *(
            [(DEFAULT_VALUES | record)[c] for c in RATE_RECORD_SCHEMA]
            for record in records
        ),
    ]
    return {
        "file_path": f"propuestas/{name}",
        "content": "\n".join(map(",".join, lines)).encode(),
    }


def build_workbook(rows: Sequence[Sequence], inline_text: bool = False) -> bytes:
    """Build an .xlsx file with ``rows`` in its first sheet (``sheet2.xml``); None is left blank."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: list[str] = []

    def render_cell(row_no: int, column: int, value: object) -> str:
        first, last = divmod(column, 26)
        tag_start = f'<c r="{chr(64 + first) if first else ""}{chr(65 + last)}{row_no}"'
        if isinstance(value, bool):
            return f'{tag_start} t="b"><v>{value:d}</v></c>'
        if not isinstance(value, str):
            return f"{tag_start}><v>{value!r}</v></c>"
        runs = f"<r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>"
        if inline_text:
            return f'{tag_start} t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si>{runs}</si>")
        return f'{tag_start} t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_sheet(sheet_rows: Sequence[Sequence]) -> str:
        xml_rows = []
        for row_no, row in enumerate(sheet_rows, 1):
            cells = (
                render_cell(row_no, *cell)
                for cell in enumerate(row)
                if cell[1] is not None
            )
            xml_rows.append(f'<row r="{row_no}">{"".join(cells)}</row>')
        return f"<worksheet {main_xmlns}><sheetData>{''.join(xml_rows)}</sheetData></worksheet>"

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="r{rel_id}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets><sheet name="a" r:id="r2"/>'
        '<sheet name="b" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            [["Año", "Semana", "SUMA(Borrador YTD)"], [2025, 1, 7]]
        ),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return content.getvalue()
