"""Tests for workbook ingestion and report period rules."""

import html
import io
import re
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterator

import pytest

from tests.datasets import assert_matches_sql, connect_duckdb, values
from tests.inputs import build_workbook
from tillproof.jobs.workbooks import check_periods, ingest_cells
from tillproof.plans import report_periods
from tillproof.sources import xlsx
from tillproof.sources.folders import read_folder
from tillproof.sources.stored_tables import StoredTable
from tillproof.sources.tables import Tables

WEEK = 10


def make_weekly_cells(
    measure: str, filled_weeks, file_path: str = "report", value: float | None = 5.0
) -> list[dict]:
    """Build cells for weeks 1-12 of 2025, with ``value`` in ``filled_weeks`` and zero elsewhere."""
    return [
        dict(
            file_path=file_path,
            row_no=week,
            year_no=2025,
            week_no=week,
            measure_name=measure,
        )
        | {"cell_value": value if week in filled_weeks else 0.0}
        for week in range(1, 13)
    ]


def test_count_and_anchor_week_are_validated_separately(inputs):
    cells = inputs.add(
        "weekly_report",
        *make_weekly_cells("SUMA Ult. 3", [8, 9, 10], "a right"),
        *make_weekly_cells("SUMA Ult. 3", [7, 8, 9], "b shifted"),
        *make_weekly_cells("SUMA Ult. 3", [9, 10], "c short"),
        *make_weekly_cells("SUMA Ult. 3", [8, 9, 10, 11], "d long"),
        *make_weekly_cells("SUMA -2", [8], "e back"),
        *make_weekly_cells("SUMA YTD", range(1, 11), "f to date"),
        *make_weekly_cells("SUMA -12", [9], "g two tokens"),
        *make_weekly_cells("Ult. 3", [1], "h not a sum"),
    )
    verdicts = report_periods.verdicts(cells, WEEK)
    assert values(verdicts, "file_path", "token", "count_ok", "week_ok") == [
        ("a right", "Ult. 3", True, True),
        ("b shifted", "Ult. 3", True, False),
        ("c short", "Ult. 3", False, None),
        ("d long", "Ult. 3", False, True),
        ("e back", "-2", True, True),
        ("f to date", "YTD", True, True),
        ("g two tokens", "-1", True, True),
        ("g two tokens", "12", False, None),
    ]


@pytest.mark.parametrize("blank", [None, float("nan")])
def test_blank_cells_count_as_populated_unless_blank_is_zero(inputs, blank):
    cells = inputs.add(
        "weekly_report", *make_weekly_cells("SUMA Ult. 3", [8, 9, 10], value=blank)
    )
    assert values(report_periods.verdicts(cells, WEEK), "actual_count") == [3]
    assert values(
        report_periods.verdicts(cells, WEEK, blank_is_zero=True), "actual_count"
    ) == [0]


def test_expected_weeks_extend_into_previous_53_week_year(inputs):
    cells = inputs.add("weekly_report", *make_weekly_cells("SUMA Ult. 3", [1]))
    assert values(
        report_periods.find_week_mismatches(cells, 2021, 1),
        "year_no",
        "week_no",
        "fault",
    ) == [
        (2020, 52, "missing"),
        (2020, 53, "missing"),
        (2021, 1, "missing"),
        (2025, 1, "extra"),
    ]


@pytest.mark.parametrize("inline_text", [False, True])
def test_first_sheet_is_unpivoted_to_one_row_per_cell(
    inputs, output, monkeypatch, inline_text
):
    monkeypatch.setattr(xlsx, "CELLS_PER_BLOCK", 12)
    padding = [None] * 30
    sheet = [
        ["Año", "Semana", "A & B", " ", "A & B", "A & B.1", *padding, 52],
        [2025, 1.5, 0, 8, "text", True, *padding, -2.5],
        [],
        ["Total", 3.0, float("nan")],
        [None, ""],
    ]
    files = inputs.add(
        "landing_files",
        {"file_path": "r.XLSX", "content": build_workbook(sheet, inline_text)},
    )
    cells = ingest_cells(files, output).read()
    assert values(cells.select("row_no", "year_no", "week_no").distinct()) == [
        (1, 2025, None),
        (2, None, None),
        (3, None, 3),
    ]
    assert values(cells, "measure_name") == sorted(
        ["52", "A & B", "A & B.1", "A & B.2"] * 3
    )
    assert values(cells.dropna(subset="cell_value"), "measure_name", "cell_value") == [
        ("52", -2.5),
        ("A & B", 0),
    ]


def test_check_periods_records_one_outcome_per_workbook(spark, tmp_path, output):
    valid_xlsx = build_workbook(
        [["Año", "Semana", "SUMA -1"], [2025, 9, 4], [2025, 10, 0]]
    )
    # The corrupt files are synthetic test data.
    contents = {
        "good.xlsx": valid_xlsx,
        "late.xlsx": build_workbook(
            [["Año", "Semana", "SUMA -1"], [2025, 9, 0], [2025, 10, 4]]
        ),
        "bare.xlsx": build_workbook([]),
        "cut.xlsx": valid_xlsx[:200],
        "scrambled.xlsx": valid_xlsx[:60] + bytes(40) + valid_xlsx[100:],
        "good.xlsx.bak": valid_xlsx,
        "empty.xlsx": b"",
        "_hidden.xlsx": valid_xlsx,
        ".old/below.xlsx": valid_xlsx,
    }
    (tmp_path / "inbox" / ".old").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "inbox" / name).write_bytes(content)
    files = read_folder(spark, str(tmp_path / "inbox"))
    assert check_periods(files, output, WEEK).read().count() == 4
    name = "substring_index(file_path, '/', -1)"
    outcomes = StoredTable(spark, f"{output}/outcomes").read()
    assert values(outcomes, name, "readable", "checks", "failed_checks", "all_ok") == [
        ("_hidden.xlsx", True, 1, 0, True),
        ("bare.xlsx", True, 0, 0, False),
        ("below.xlsx", True, 1, 0, True),
        ("cut.xlsx", False, 0, 0, False),
        ("empty.xlsx", False, 0, 0, False),
        ("good.xlsx", True, 1, 0, True),
        ("late.xlsx", True, 1, 1, False),
        ("scrambled.xlsx", False, 0, 0, False),
    ]
    reasons = dict(
        values(StoredTable(spark, f"{output}/quarantine").read(), name, "reason")
    )
    assert reasons.keys() == {"cut.xlsx", "empty.xlsx", "scrambled.xlsx"}
    assert "zip" in reasons["cut.xlsx"] and "zip" in reasons["empty.xlsx"]


def test_error_near_end_of_sheet_quarantines_whole_workbook(
    inputs, output, monkeypatch
):
    monkeypatch.setattr(xlsx, "CELLS_PER_BLOCK", 6)
    monkeypatch.setattr(xlsx, "MAX_ROWS", 9)
    sheet = [["Año", "Semana", "SUMA -1"], *([2025, week, 1] for week in range(1, 10))]
    files = inputs.add(
        "landing_files", {"file_path": "r.xlsx", "content": build_workbook(sheet)}
    )
    assert ingest_cells(files, output).read().isEmpty()
    assert StoredTable(inputs.spark, f"{output}/quarantine").read().count() == 1


def test_period_rules_can_be_overridden(inputs):
    cells = inputs.add("weekly_report", *make_weekly_cells("SUMA d'été Ult. 3", [7, 8]))
    rules = [report_periods.Period("summer", "d'été", weeks=2, weeks_back=2)]
    verdicts = report_periods.verdicts(cells, WEEK, rules=rules)
    assert values(verdicts, "token", "count_ok", "week_ok") == [("d'été", True, True)]


def test_file_passes_only_if_it_has_checks_and_none_fail(inputs):
    cells = inputs.add(
        "weekly_report",
        *make_weekly_cells("SUMA -1", [9], "right"),
        *make_weekly_cells("Notas", [1], "right"),
        *make_weekly_cells("SUMA -12", [9], "twice"),
        *make_weekly_cells("SUMA Otro", [9], "unchecked"),
    )
    assert values(report_periods.compute_file_status(cells, WEEK)) == [
        ("right", 1, 0, 1, 0, True),
        ("twice", 2, 1, 0, 1, False),
        ("unchecked", 0, 0, 1, 0, False),
    ]


def test_rolling_periods_run_from_monday_to_sunday(inputs):
    amounts = {
        "2025-06-23": 1,
        "2025-06-22 23:59:59": 2,
        "2025-06-16": 4,
        "2025-06-15 23:59:59": 8,
        "2025-06-01": 16,
        "2025-01-06": 32,
        "2024-12-30": 64,
        "2024-12-29": 128,
        "2024-06-23": 256,
        None: 512,
    }
    sales = (
        {"transaction_date": day, "gross_amount": amount}
        for day, amount in amounts.items()
    )
    report = report_periods.compute_rolling_sales(
        inputs.add("settlements", *sales), 2025, 25
    )
    assert values(report.drop("merchant_id")) == [
        (6, 14, 30, 30, 30, 62, 254, 126, 8, 0, 16)
    ]


def test_archived_reports_get_the_same_verdicts_as_workbooks(
    inputs, medium_data, output
):
    sheets = defaultdict(lambda: defaultdict(dict))
    archived_cells = (
        connect_duckdb(medium_data)
        .sql("SELECT * FROM weekly_report ORDER BY row_no")
        .fetchall()
    )
    for path, row_no, year, week, measure, value in archived_cells:
        sheets[path][row_no] |= {"Año": year or "Total", "Semana": week, measure: value}
    files = []
    for path, rows in sheets.items():
        grid = [
            list(rows[1]),
            *([row[name] for name in rows[1]] for row in rows.values()),
        ]
        files.append({"file_path": path, "content": build_workbook(grid)})
    verdicts = check_periods(inputs.add("landing_files", *files), output, 25).read()
    assert assert_matches_sql(verdicts, "report_period_verdicts", medium_data) > 100


def parse_cells_with_regex(path: str, content: bytes) -> Iterator[tuple]:
    """Parse cells without an XML parser, as a reference. Only supports the sample workbooks."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search('r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'"{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall("<si>(.*?)</si>", parts["xl/sharedStrings.xml"])
    grid = {}
    cell_pattern = r'<c r="(\w)(\d+)"(.*?)>(.*?)</c>'
    for letter, row, type_attr, body in re.findall(
        cell_pattern, parts[f"xl/{sheet_path}"]
    ):
        body = shared_strings[int(body[3:-4])] if '"s"' in type_attr else body
        text = html.unescape(re.sub("<.*?>", "", body))
        grid[letter, int(row) - 1] = text if type_attr else float(text)
    numeric_cells = {
        coord: value for coord, value in grid.items() if isinstance(value, float)
    }
    headers = [(letter, text) for (letter, row), text in grid.items() if row == 0][2:]
    for i, (letter, text) in enumerate(headers):
        duplicate_count = [header for _, header in headers[:i]].count(text)
        for row in range(1, max(row for _, row in grid) + 1):
            year, week, value = (
                numeric_cells.get((column, row)) for column in ("A", "B", letter)
            )
            yield path, row, year, week, (
                f"{text}.{duplicate_count}" if duplicate_count else text
            ), value


def test_sample_workbook_cells_match_reference_parser(spark, data_root, output):
    data_dir = str(data_root / "sf0.1")
    query = (
        "SELECT file_path, content FROM landing_files WHERE file_path ILIKE '%.xlsx'"
    )
    workbooks = connect_duckdb(data_dir).sql(query).fetchall()
    expected = [
        cell
        for path, content in workbooks
        for cell in parse_cells_with_regex(path, content)
    ]
    cells = ingest_cells(Tables(spark, data_dir).read("landing_files"), output).read()
    assert expected and Counter(map(tuple, cells.collect())) == Counter(expected)
