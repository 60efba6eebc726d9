from datetime import date

import pytest

from tests.datasets import assert_matches_sql, values
from tillproof.jobs.rate_cards import (
    ingest_uploads,
    merge_history,
    select_latest_uploads,
)
from tillproof.plans import rate_cards
from tillproof.queries import rates as queries
from tillproof.sources.schemas import RATE_RECORD_SCHEMA
from tillproof.sources.stored_tables import StoredTable

HEADER = ",".join(RATE_RECORD_SCHEMA)

# Synthetic files that cover CSV edge cases and malformed input.
QUOTED_CSV = f'\r\n{HEADER}\r\n\r\n"a,b","""","x\r\ny", z ,"",,"😀"\r\n""\r\n'
UPLOADS = {
    "plain.csv": f"{HEADER}\n007,2,3,4,5,6,7,8".encode(),
    "quoted.CSV": QUOTED_CSV.encode("utf-8-sig"),
    "reordered.csv": f"note,mcc_code,{HEADER}\n\"{'long, ' * 50_000}\",first,1,second\n".encode(),
    "ragged.csv": f"{HEADER}\n1,2,3,4,5,6,7,8,9\nshort\n".encode(),
    "header only.csv": HEADER.encode(),
    "empty.csv": b"",
    "blank.csv": "\n\r\n".encode("utf-8-sig"),
    "latin.csv": f"{HEADER}\naño\n".encode("latin-1"),
    "semicolons.csv": HEADER.replace(",", ";").encode(),
    "partial.csv": f"{HEADER.replace('end_date', 'End_Date')}\n1\n2\n".encode(),
    "ignored.csv.bak": f"{HEADER}\n1\n".encode(),
}


@pytest.fixture
def uploads(inputs):
    rows = (
        {"file_path": path, "content": content} for path, content in UPLOADS.items()
    )
    return inputs.add("landing_files", *rows)


def test_upload_parsing_matches_reference_sql(spark, inputs, uploads, output):
    statuses = queries.rate_file_validation(spark, inputs.folder)
    assert assert_matches_sql(statuses, "rate_file_validation", inputs.folder) == 10
    rates = ingest_uploads(uploads, output).read().drop("modified_at")
    assert assert_matches_sql(rates, "rate_file_ingest", inputs.folder) == 5


def test_quarantine_is_idempotent_across_interruptions_and_reruns(
    spark, uploads, output, stopping
):
    with stopping(2):
        ingest_uploads(uploads, output)
    assert ingest_uploads(uploads, output).read().count() == 5
    assert ingest_uploads(uploads, output).read().count() == 5
    quarantine = StoredTable(spark, f"{output}/quarantine").read()
    assert values(quarantine, "file_path", "record_no", "reason") == [
        ("blank.csv", None, "empty"),
        ("empty.csv", None, "empty"),
        ("latin.csv", None, "bad_encoding"),
        ("partial.csv", None, "missing_columns"),
        ("ragged.csv", 1, "too_many_fields"),
        ("semicolons.csv", None, "missing_columns"),
    ]


def test_folder_without_csv_is_reported(spark, inputs, output):
    paths = ["a/z.csv", "a/deep/_b.CSV", "b/old.csv.bak", "loose.csv", "/nameless.csv"]
    files = inputs.add(
        "landing_files",
        *({"file_path": f"propuestas/{path}", "content": b""} for path in paths),
    )
    assert values(
        select_latest_uploads(files, output), "folder", "candidates", "file_path"
    ) == [
        ("a", 2, "propuestas/a/deep/_b.CSV"),
        ("b", 0, None),
    ]
    assert values(StoredTable(spark, f"{output}/errors").read()) == [
        ("b", "no_csv_file")
    ]


def test_get_current_rates_raises_without_snapshot(inputs):
    with pytest.raises(FileNotFoundError):
        rate_cards.get_current_rates(
            inputs.add("rate_card", {"file_path": "rates.csv.tmp"})
        )


def test_contiguous_overlaps_merge_into_one_conflict(inputs):
    periods = [
        (1, 10),
        (3, 6),
        (5, 8),
        (11, 12),
        (15, 16),
        (15, 16),
        (17, 17),
        (17, 17),
        (28, 20),
    ]
    records = inputs.add(
        "rate_card",
        *(
            {"start_date": f"2025-01-{a:02d}", "end_date": f"2025-01-{b:02d}"}
            for a, b in periods
        ),
    )
    conflicts = rate_cards.find_gaps_and_overlaps(rate_cards.get_current_rates(records))
    assert values(conflicts, "day(from_date)", "day(to_date)", "kind", "max_rates") == [
        (3, 8, "overlap", 3),
        (13, 14, "gap", 0),
        (15, 17, "overlap", 2),
    ]


def test_history_merge_resumes_and_adds_version_for_reverted_rate(
    spark, inputs, output, stopping
):
    records = inputs.add(
        "rate_card",
        {"modified_at": "2025-01-01"},
        {"modified_at": "2025-02-01", "fee_card_present": "1.4500"},
        {"modified_at": "2025-02-01", "file_path": "z.csv"},
        {"modified_at": "2025-03-01"},
        {"modified_at": "2025-03-01"},
    )
    with stopping(2):
        merge_history(records, output)
    history = merge_history(records, output)
    assert values(
        history.read(), "date(known_from)", "date(known_to)", "fee_card_present"
    ) == [
        (date(2025, 1, 1), date(2025, 2, 1), "1.45"),
        (date(2025, 2, 1), date(2025, 3, 1), "1.4500"),
        (date(2025, 3, 1), None, "1.45"),
    ]
    assert merge_history(records, output).version == history.version == 3
    changes = queries.rate_card_snapshot_changes(spark, inputs.folder)
    assert values(changes, "change_type") == ["changed", "changed"]
