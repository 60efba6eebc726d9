"""Tests for running the audits from a settings file."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.datasets import values
from tests.inputs import build_workbook
from tillproof.cli import main
from tillproof.jobs.audit_settings import AuditSettings, SettingsError
from tillproof.jobs.configured import SETTINGS_FILE, run_audits
from tillproof.queries.checks import configured_audit_job
from tillproof.queries.settings import REVISED_TERMS
from tillproof.sources.schemas import INPUT_TABLE_SCHEMAS
from tillproof.sources.stored_tables import StoredTable


@pytest.fixture
def borderline(inputs):
    """Add one row per job whose result differs between the revised and default settings."""
    weeks = [[2025, week, 1, 1] for week in range(26)]
    report = build_workbook([["Año", "Semana", "SUMA Semestre", "SUMA Total"], *weeks])
    amex = {"card_brand": "AMEX"}
    sale = {
        "issuer_name": "999999-BCO_GENERICO",
        "variable_fee_rate": 0,
        "commission_amount": 121,
    }
    rows_by_table = {
        "settlements": [amex | sale],
        "transaction_facts": [{}],
        "rate_card": [amex],
        "objetivos": [{"objetivo": "4.99"}, {"objetivo": 5}],
        "costos_marcas": [{}],
        "landing_files": [{"file_path": "a.xlsx", "content": report}],
    }
    for table in INPUT_TABLE_SCHEMAS:
        inputs.add(table, *rows_by_table.get(table, []))
    return inputs


def test_revised_settings_are_applied_to_each_job(spark, borderline):
    assert values(configured_audit_job(spark, borderline.folder)) == [
        ("cost_consolidation_job", "Internacional", 1, 1),
        ("fee_audit_job", "Error 2: Tarifa en 0 sin cuotas", 1, 100),
        ("invalid_target_job", "BELOW", 1, 1),
        ("report_period_job", "Semestre", 1, 1),
        ("report_period_job", "Total", 1, 0),
        ("source_reconciliation_job", "LIQUIDACIONES", 1, 10),
    ]


def test_runs_with_different_settings_are_stored_separately(
    spark, borderline, tmp_path, output
):
    (tmp_path / "usual.json").write_text("{}")
    common_args = [
        "--data",
        borderline.folder,
        "--output",
        output,
        "--run-date",
        "2025-06-20",
    ]
    for settings_path in (tmp_path / "usual.json", REVISED_TERMS):
        assert main(["run-audits", "--settings", str(settings_path), *common_args]) == 0
    saved_paths = Path(output).glob(f"audits/*/{SETTINGS_FILE}")
    run_dirs = {
        json.loads(path.read_text())["tax_factor"]: path.parent for path in saved_paths
    }
    assert run_dirs.keys() == {1.19, 1.21}
    assert values(StoredTable(spark, f"{run_dirs[1.19]}/overview").read()) == [
        ("cost_consolidation_job", "Nacional", 1, 1),
        ("report_period_job", "Semestre", 1, 0),
    ]


def test_settings_round_trip_through_json():
    serialized = AuditSettings.from_json(
        REVISED_TERMS.read_text(encoding="utf-8")
    ).as_json()
    assert AuditSettings.from_json(json.dumps(serialized)).as_json() == serialized


def test_error_lists_all_invalid_settings():
    invalid_settings = {
        "colour": "red",
        "since": "yesterday",
        "lowest_valid_target": True,
        "foreign_issuers": "BANK",
        "tax_factor": 0.19,
        "reconciled_sources": ["CHECKIN", {"source": "X"}],
        "report_week": 54,
        "period_rules": {"Total": {"expected_week": 3}},
    }
    with pytest.raises(SettingsError) as exc_info:
        AuditSettings.from_json(json.dumps(invalid_settings | {"excluded_types": []}))
    assert [error.split()[0] for error in str(exc_info.value).split("; ")] == list(
        invalid_settings
    )


def test_source_with_missing_columns_fails_before_any_write(borderline, output):
    source = {
        "source": "X",
        "table": "objetivos",
        "time": "moment",
        "amount": "objetivo",
    }
    settings = AuditSettings.from_json(json.dumps({"reconciled_sources": [source]}))
    with pytest.raises(SettingsError, match="reconciled_sources.*moment, tx_codigo"):
        run_audits(borderline, settings, output, date(2025, 6, 20))
    assert not Path(output).exists()
