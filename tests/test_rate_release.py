"""Tests for merging proposals into the rate card and publishing the result."""

from datetime import date
from pathlib import Path

import pytest

from tests.datasets import values
from tests.inputs import make_proposal_row
from tillproof.cli import main
from tillproof.jobs.fees import load_rates
from tillproof.jobs.rate_cards import release_card
from tillproof.sources.filesystem import Folder
from tillproof.sources.stored_tables import StoredTable

RUN_DATE = date(2025, 6, 24)


def make_period(start_day: int, end_day: int, **columns: str) -> dict:
    return {
        "start_date": f"2025-06-{start_day:02}",
        "end_date": f"2025-06-{end_day:02}",
        **columns,
    }


def test_current_rates_are_trimmed_around_accepted_proposal(spark, inputs, output):
    current_periods = [(1, 9), (1, 10), (5, 25), (10, 20), (20, 21), (21, 30), (15, 12)]
    edge_case_rate = {
        "merchant_identifier": "",
        "card_brand": ' "A",\r\nB ',
        "start_date": None,
    }
    inputs.add(
        "rate_card", *(make_period(*days) for days in current_periods), edge_case_rate
    )
    inputs.add("rate_card", make_period(12, 13, mcc_code="unproposed"))
    files = inputs.add(
        "landing_files",
        make_proposal_row(
            "a/p.csv",
            make_period(1, 2),
            make_period(10, 20),
            make_period(4, 3),
            {"end_date": "INF"},
        ),
        make_proposal_row(
            "b/p.csv", make_period(1, 30), {"mcc_code": ""}, {"fee_card_present": "x"}
        ),
    )
    rate_card = release_card(
        load_rates(inputs), files, f"{output}/rates", output, RUN_DATE
    )
    assert values(rate_card, "origin", "day(start_date)", "day(end_date)") == [
        ("kept", None, 31),
        ("kept", 1, 9),
        ("kept", 12, 13),
        ("kept", 15, 12),
        ("kept", 21, 30),
        ("proposed", 10, 20),
        ("trimmed", 1, 9),
        ("trimmed", 5, 9),
        ("trimmed", 21, 21),
        ("trimmed", 21, 25),
    ]
    assert values(load_rates(inputs, f"{output}/rates")) == values(
        rate_card.drop("origin")
    )
    assert values(
        StoredTable(spark, f"{output}/declined").read(), "record_no", "reason"
    ) == [
        (1, "outranked"),
        (1, "outranked"),
        (2, "incomplete_key"),
        (3, "reversed_period"),
        (3, "unreadable_fee"),
        (4, "unreadable_date"),
    ]


@pytest.mark.usefixtures("spark")
def test_interrupted_release_keeps_previous_rate_card_active(
    inputs, tmp_path, output, monkeypatch
):
    folder = tmp_path / "rates"
    content = make_proposal_row("", {})["content"]
    folder.mkdir()
    (folder / "signed.csv").write_bytes(content)
    inputs.add("landing_files", make_proposal_row("a/p.csv", make_period(10, 20)))
    path_args = [
        "--data",
        inputs.folder,
        "--output",
        output,
        "--rate-folder",
        str(folder),
    ]
    command = ["release-rate-card", "--run-date", str(RUN_DATE), *path_args]
    original_rename = Folder.rename

    def fail_on_csv_rename(parent: Folder, name: str, new_name: str) -> None:
        if Path(new_name).suffix == ".csv":
            raise RuntimeError("stopped by the test")
        original_rename(parent, name, new_name)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "rename", fail_on_csv_rename)
        assert main(command) == 1
    assert load_rates(inputs, str(folder)).count() == 1
    assert main(command) == 0
    assert load_rates(inputs, str(folder)).count() == 3
    assert (folder / "signed.csv").read_bytes() == content
