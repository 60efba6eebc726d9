import json
from datetime import date
from pathlib import Path

import pytest

from tests.datasets import assert_matches_sql, values
from tests.inputs import build_workbook
from tillproof.cli import build_parser, main
from tillproof.sources.bulletins import OutboxReport
from tillproof.sources.schemas import INPUT_TABLE_SCHEMAS, RATE_RECORD_SCHEMA
from tillproof.sources.stored_tables import StoredTable

RUN_DATE_ARGS = ("--run-date", "2025-06-20")

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("arguments", "table", "sql_name"),
    [
        (["consolidate-costs"], "costs", "cost_consolidation_job"),
        (["load-cost-ledger"], "cost_ledger/ledger", "cost_ledger_load"),
        (["issue-refunds"], "refund_statements", "fee_refund_statements"),
        (["merge-rate-history"], "rate_history", "rate_card_history_merge"),
        (["repair-consolidated"], "consolidated", "consolidated_repair_merge"),
        (["correct-segmentation"], "segmentation", "merchant_segment_correction"),
        (["book-cost-centres"], "cost_centre_bookings", "cost_centre_allocation"),
        (
            ["upsert-settlements", "--buckets", "500x4"],
            "current_settlements",
            "settlement_upsert",
        ),
        (["query", "--name", "cost_subtotals"], "cost_subtotals", "cost_subtotals"),
        (
            ["stream", "--job", "reconciliation"],
            "streams/reconciliation/status",
            "stream_source_reconciliation",
        ),
    ],
)
def test_commands_write_expected_tables(
    rough_data, output, arguments, table, sql_name, spark
):
    assert main([*arguments, "--data", rough_data, "--output", output]) == 0
    assert_matches_sql(
        StoredTable(spark, f"{output}/{table}").read(), sql_name, rough_data
    )


@pytest.mark.parametrize(
    ("arguments", "published"),
    [
        (
            ["audit-fees", *RUN_DATE_ARGS, "--scope", '{"12345678-5": null}'],
            "outbox/fee_audit-*/*",
        ),
        (["export-fee-details", *RUN_DATE_ARGS], "outbox/fee_discrepancies/*"),
        (
            ["audit-fees", *RUN_DATE_ARGS, "--tax-factor", "1.21"],
            "outbox/fee_audit-*/*",
        ),
        (["backfill-fee-audit"], "audit_history"),
        (["post-fee-corrections"], "corrections/journal"),
        (
            ["check-targets", "--as-of", "2025-06-20", "--lowest-valid", "5"],
            "outbox/invalid*/*",
        ),
        (["ingest-rate-files"], "rate_uploads/rates"),
        (["merge-costs", "--loaded-before", "2025-07-01"], "running_costs"),
        (
            ["check-sources", *RUN_DATE_ARGS, "--sources", "CHECKIN"],
            "outbox/source_reconciliation-*/*",
        ),
        (
            ["check-classes", *RUN_DATE_ARGS, "--expected", '{"ceco_final": 7}'],
            "outbox/merchant*/*",
        ),
        (
            ["check-reports", "--week", "25", "--blank-is-zero"],
            "report_checks/outcomes",
        ),
        (["ingest-workbooks"], "workbooks/cells"),
        (["load-settlements"], "validated_settlements/accepted"),
        (["stream", "--job", "fee-audit"], "streams/fee-audit/summary"),
        (["stream", "--job", "workbook-checks", "--week", "25"], "streams/*/outcomes"),
    ],
)
def test_commands_publish_to_expected_paths(inputs, output, arguments, published):
    rows = {
        "settlements": {"variable_fee_rate": 0},
        "segmentacion": {"rut_comercio": "a", "clasificacion_final": "Otra"},
        "lista_comercios": {"rut_comercio": "a"},
        "landing_files": {"file_path": "a.xlsx", "content": build_workbook([])},
    }
    for table in INPUT_TABLE_SCHEMAS:
        inputs.add(table, rows.get(table, {}))
    assert main([*arguments, "--data", inputs.folder, "--output", output]) == 0
    assert list(Path(output).glob(f"{published}/manifests/*.json"))


@pytest.mark.parametrize("name", ["rates.csv", "_rates.csv"])
def test_reads_multiline_rate_card_regardless_of_file_name(
    spark, inputs, tmp_path, output, name
):
    inputs.add("settlements", {"variable_fee_rate": 0})
    inputs.add("transaction_facts", {})
    record = '"two\nlines",12345678,5411,VISA,CREDITO,2025-01-01,inf,1.45,1.75'
    (tmp_path / "rates").mkdir()
    (tmp_path / "rates" / name).write_text(
        f"note,{','.join(RATE_RECORD_SCHEMA)}\n{record}\n"
    )
    path_args = [
        "--data",
        inputs.folder,
        "--output",
        output,
        "--rate-folder",
        f"{tmp_path}/rates",
    ]
    assert main(["audit-fees", *RUN_DATE_ARGS, *path_args]) == 0
    report = OutboxReport(spark, f"{output}/outbox", "fee_audit", date(2025, 6, 20))
    assert values(report.attachment("summary"), "total_quantified_error") == [
        "-145",
        "-145",
    ]


def test_stream_uses_configured_bucket_sizes(spark, inputs, output):
    inputs.add("transaction_facts", {"transaction_id": 1}, {"transaction_id": 11})
    path_args = ["--data", inputs.folder, "--output", output]
    assert (
        main(["stream", "--job", "family-values", "--buckets", "10x2", *path_args]) == 0
    )
    families = StoredTable(spark, f"{output}/streams/family-values/families")
    assert families.folders.keys() == {"0", "1"}


def test_compact_prints_obsolete_folders(spark, output, capsys):
    table = StoredTable(spark, f"{output}/numbers", {"id": "bigint"})
    table.append(spark.range(2))
    table.append(spark.range(3))
    assert main(["compact", "--output", output, "--path", "numbers"]) == 0
    obsolete_paths = [f"{output}/numbers/{folder}" for folder in table.folders["none"]]
    assert capsys.readouterr().out.splitlines() == obsolete_paths


def test_check_targets_applies_cli_options(rough_data, output, spark):
    arguments = [
        "--as-of",
        "2025-06-20",
        "--month",
        "2025-05",
        "--merchants",
        "11111111-1",
    ]
    assert (
        main(["check-targets", "--data", rough_data, "--output", output, *arguments])
        == 0
    )
    (topic,) = Path(output, "outbox").iterdir()
    alert = OutboxReport(spark, f"{output}/outbox", topic.name, date(2025, 6, 20))
    assert alert.contents["title"].endswith("Mayo 2025")
    assert set(values(alert.attachment("null"), "id_comercio")) == {"11111111-1"}


def test_failure_is_recorded_and_exits_non_zero(rough_data, tmp_path, output):
    arguments = [
        "--data",
        rough_data,
        "--output",
        output,
        "--rate-folder",
        str(tmp_path),
    ]
    assert main(["audit-fees", *RUN_DATE_ARGS, *arguments]) == 1
    (record,) = Path(output, "failures").glob("audit-fees-*.json")
    assert json.loads(record.read_text())["error"].startswith(
        "FileNotFoundError: there is no CSV"
    )


def test_failed_check_fails_daily_run_without_blocking_other_checks(
    rough_data, output, spark
):
    arguments = [
        "--data",
        rough_data,
        "--output",
        output,
        "--table",
        f"objetivos={output}/absent",
    ]
    assert main(["daily-checks", *RUN_DATE_ARGS, *arguments]) == 1
    status_df = StoredTable(spark, f"{output}/daily_checks/status").read()
    assert values(status_df, "check_name", "fired") == [
        ("invalid_target_job", None),
        ("merchant_classification_job", True),
        ("source_reconciliation_job", True),
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ["audit-fees"],
        ["audit-fees", *RUN_DATE_ARGS, "--tax-factor", "NaN"],
        ["upsert-settlements", "--buckets", "0x4"],
        ["run-audits", *RUN_DATE_ARGS, "--settings", "absent.json"],
        ["check-sources", *RUN_DATE_ARGS, "--sources", "UNKNOWN"],
        ["check-classes", *RUN_DATE_ARGS, "--expected", '{"colour": "red"}'],
        ["consolidate-costs", "--table", "unknown=somewhere"],
    ],
)
def test_parser_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args([*arguments, "--output", "unused"])
