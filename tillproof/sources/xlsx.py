"""Decode the first sheet of an XLSX workbook. Runs on executors and has no Spark imports."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from itertools import batched, chain, repeat
from xml.etree import ElementTree

import pyarrow as pa

# Sheet size limits of the XLSX format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
CELLS_PER_BLOCK = 100_000

BLOCK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "problem": pa.string(),
        "measures": pa.list_(pa.string()),
        "first_row_no": pa.int32(),
        "grid": pa.list_(pa.list_(pa.float64())),
    }
)

Row = dict[int, float | str]


def decode_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode ``(file_path, content)`` rows into blocks of consecutive sheet rows."""
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            for block in _read_validated_blocks(content.as_py()):
                yield pa.RecordBatch.from_pylist(
                    [{"file_path": path, **block}], BLOCK_SCHEMA
                )


def _read_validated_blocks(content: bytes) -> Iterable[dict]:
    """Validate the whole sheet before returning any blocks. Multi-block sheets are parsed twice."""
    try:
        blocks = _iter_blocks(_read_first_sheet(content))
        first_block = next(blocks)
        remaining_count = sum(1 for _ in blocks)
    except Exception as error:
        # Corrupt archives and XML raise many exception types; one bad file must not fail the rest.
        return [{"problem": f"{type(error).__name__}: {error}"}]
    return (
        _iter_blocks(_read_first_sheet(content)) if remaining_count else [first_block]
    )


def _iter_blocks(rows: Iterator[Row]) -> Iterator[dict]:
    """Yield blocks of ``[year, week, *measures]`` rows, replacing non-numeric values with None."""
    measures = {
        column: name
        for column, name in _parse_headers(next(rows, {})).items()
        if column > 2
    }
    columns = [1, 2, *measures]
    rows_per_block = CELLS_PER_BLOCK // len(columns)
    numeric_rows = (
        [c if isinstance(c, float) else None for c in map(row.get, columns)]
        for row in rows
    )
    grids = batched(numeric_rows, rows_per_block)
    for block_index, grid in enumerate(chain([next(grids, ())], grids)):
        yield {
            "measures": [*measures.values()],
            "first_row_no": block_index * rows_per_block + 1,
            "grid": grid,
        }


def _parse_headers(row: Row) -> dict[int, str]:
    """Return non-blank headers by column number, suffixing duplicates with ``.1``, ``.2``, etc."""
    raw_headers = {
        column: cell if isinstance(cell, str) else repr(cell).removesuffix(".0")
        for column, cell in sorted(row.items())
    }
    original_names = set(raw_headers.values())
    used_names = set()
    headers = {}
    for column, text in raw_headers.items():
        name, suffix = text, 0
        while name in used_names or (suffix and name in original_names):
            suffix += 1
            name = f"{text}.{suffix}"
        if text.strip():
            used_names.add(name)
            headers[column] = name
    return headers


def _read_first_sheet(content: bytes) -> Iterator[Row]:
    """Yield each row's non-blank cells from the first listed sheet, omitting trailing empty rows."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        relationships = _read_relationships(archive, workbook_part)
        first_sheet = ElementTree.fromstring(archive.read(workbook_part)).find(
            "{*}sheets/{*}sheet"
        )
        rel_id = next(
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        strings_part = relationships.get("sharedStrings")
        shared_strings = (
            [
                _extract_text(item)
                for item in _iter_xml_elements(archive, strings_part, "si")
            ]
            if strings_part
            else []
        )
        row_no = last_yielded_row_no = 0
        for row in _iter_xml_elements(archive, relationships[rel_id], "row"):
            row_no, column_no, cells = int(row.get("r", row_no + 1)), 0, {}
            for cell in row.iterfind("{*}c"):
                column_no = (
                    _parse_column_number(cell.get("r"))
                    if cell.get("r")
                    else column_no + 1
                )
                if row_no > MAX_ROWS or column_no > MAX_COLUMNS:
                    raise ValueError(
                        f"cell {row_no}:{column_no} lies outside any sheet"
                    )
                if (value := _parse_cell_value(cell, shared_strings)) != "":
                    cells[column_no] = value
            if cells:
                if row_no <= last_yielded_row_no:
                    raise ValueError(
                        f"row {row_no} comes after row {last_yielded_row_no}"
                    )
                yield from repeat({}, row_no - last_yielded_row_no - 1)
                yield cells
                last_yielded_row_no = row_no


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    relationships = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.get("Target"))
        ).lstrip("/")
        relationships[rel.get("Id")] = relationships[
            posixpath.basename(rel.get("Type"))
        ] = target
    return relationships


def _iter_xml_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> float | str:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    raw_value = cell.findtext(cell.tag[:-1] + "v", "")
    if raw_value and cell_type == "n":
        return float(raw_value)
    return (
        shared_strings[int(raw_value)] if raw_value and cell_type == "s" else raw_value
    )


def _extract_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_column_number(cell_ref: str) -> int:
    column_no = 0
    for letter in re.match("[A-Z]+", cell_ref.upper()).group():
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no
