import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.datasets import assert_matches_sql, physical_plan, values
from tillproof.jobs import fees
from tillproof.jobs.settlements import load_validated
from tillproof.operators.layouts import MissingColumnsError
from tillproof.plans import fee_charges
from tillproof.plans.fee_audit import ErrorRules
from tillproof.queries import fees as queries
from tillproof.sources.bulletins import OutboxReport
from tillproof.sources.schemas import RATE_RECORD_SCHEMA
from tillproof.sources.stored_tables import StoredTable
from tillproof.sources.tables import Tables

RUN_DATE = date(2025, 6, 11)

# Card-present flag, charged percentage, family fee (cancellations only), instalment flag, MCC.
CHARGES = [
    ("Si", "1.45", None, 0, "5411"),
    ("No", "1.75", None, 0, "5411"),
    ("Si", "2.00", "2.00", 0, "5411"),
    ("Si", "0", None, 0, "0"),
    ("Si", "0", None, 0, "5411"),
    ("No", "0", None, 1, "5411"),
    ("Si", "1.00", None, 1, "5411"),
    ("Si", "2.90", None, 1, "5411"),
    ("Si", "2.00", "1.80", 0, "5411"),
    (None, "1.75", None, 0, "5411"),
]


@pytest.fixture
def every_class(inputs):
    """Add ten sales of 10,000 with contract rates of 1.45% and 1.75%; seven are mischarged."""
    settlements, facts = [], []
    for transaction_id, (flag, percent, family_fee, instalment, mcc) in enumerate(
        CHARGES
    ):
        join_key = {"transaction_code": f"T{transaction_id}"}
        trx_type = "ANULACION_TIPO_A" if family_fee else "VENTA"
        rate = Decimal(percent) / 100
        settlements.append(
            dict(
                join_key,
                transaction_type=trx_type,
                variable_fee_rate=rate,
                is_installment=instalment,
            )
        )
        facts.append(
            dict(join_key, transaction_id=transaction_id, card_present_flag=flag)
            | dict(mcc_code=mcc, fee_percentage=family_fee)
        )
    inputs.add("settlements", *settlements)
    inputs.add("transaction_facts", *facts)
    inputs.add("rate_card", {}, {"mcc_code": "0"})
    return inputs


def read_csv_parts(report: OutboxReport, name: str) -> list[bytes]:
    parts = Path(report.attachment_path(name)).glob("part*")
    return [part.read_bytes() for part in sorted(parts)]


def test_report_sorts_error_classes_by_amount_with_total_last(
    spark, every_class, output
):
    summary = fees.audit_fees(
        every_class, fees.load_rates(every_class), output, RUN_DATE
    ).collect()
    actual = [
        (row[0][:7], row.affected_transactions, row.total_quantified_error)
        for row in summary
    ]
    assert actual == [
        ("Error 5", 1, 145),
        ("No clas", 2, 20),
        ("Error 4", 1, -45),
        ("Error 1", 1, -145),
        ("Error 2", 1, -145),
        ("Error 3", 1, -175),
        ("TOTAL G", 7, -345),
    ]
    report = OutboxReport(spark, output, fees.REPORT_TOPIC, RUN_DATE)
    lines = b"".join(read_csv_parts(report, "summary")).decode().splitlines()
    assert (
        lines[-1] == "7,TOTAL GENERAL,7,7,70.000,70.000,-345,-345,2025-06-09,2025-06-09"
    )
    assert report.attachment_path("MTD").endswith("fee_audit_MTD_20250611.csv")
    assert report.attachment("diario").count() == 7


def test_rules_can_be_replaced_and_classes_excluded(every_class, output):
    rules = ErrorRules({"Free": "applied_var_fee = 0"}, excluded=["No clasificados"])
    rates_df = fees.load_rates(every_class)
    summary_df = fees.audit_fees(every_class, rates_df, output, RUN_DATE, rules=rules)
    assert values(summary_df, "error_classification", "affected_transactions") == [
        ("Free", 3),
        ("TOTAL GENERAL", 3),
    ]


def test_empty_scope_publishes_total_row_and_headers(spark, every_class, output):
    summary_df = fees.audit_fees(
        every_class, fees.load_rates(every_class), output, RUN_DATE, scope={}
    )
    assert values(summary_df) == [("TOTAL GENERAL", 0, 0, 0, 0, 0, 0)]
    report = OutboxReport(spark, output, fees.AuditConfig(scope={}).topic, RUN_DATE)
    for scope in ("diario", "MTD"):
        (content,) = read_csv_parts(report, scope)
        assert (
            content.startswith(b"\xef\xbb\xbfmerchant_id,")
            and content.count(b"\n") == 1
        )


def test_scoped_run_does_not_overwrite_full_report(spark, every_class, output):
    for scope in (None, {"other": ["2", "1"]}):
        fees.audit_fees(
            every_class, fees.load_rates(every_class), output, RUN_DATE, scope
        )
    topics = sorted(topic.name for topic in Path(output).iterdir())
    full, scoped = (OutboxReport(spark, output, topic, RUN_DATE) for topic in topics)
    assert (full.attachment("MTD").count(), scoped.attachment("MTD").count()) == (7, 0)
    assert full.contents["facts"]["scope"] is None
    assert scoped.contents["facts"]["scope"] == {"other": ["1", "2"]}


def test_tax_factor_and_amex_issuer_are_configurable(inputs, output):
    inputs.add("settlements", {"card_brand": "AMEX", "commission_amount": 200})
    inputs.add("transaction_facts", {})
    intl_rate = {
        "card_brand": "AMEX",
        "product_category": "INTERNACIONAL",
        "fee_card_present": "3",
    }
    inputs.add("rate_card", intl_rate)
    config = fees.AuditConfig(tax_factor=Decimal(2), foreign_amex_issuer="BANK")
    details_df = fees.publish_audit(
        inputs, fees.load_rates(inputs), output, RUN_DATE, config
    )
    assert (
        values(details_df, "transaction_origin", "total_fee")
        == [("Internacional", 100)] * 2
    )


def test_latest_day_is_computed_before_scope_filter(inputs, output):
    undercharged = {"variable_fee_rate": 0}
    inputs.add(
        "settlements",
        undercharged | {"settlement_date": "2025-05-31 23:59:59"},
        undercharged | {"settlement_date": "2025-06-01"},
        undercharged | {"settlement_date": "2025-06-02"},
        undercharged | {"settlement_date": "2025-06-03", "store_id": "2"},
    )
    inputs.add("transaction_facts", {})
    inputs.add("rate_card", {})
    scope = {"12345678-5": ["1"]}
    summary_df = fees.audit_fees(
        inputs, fees.load_rates(inputs), output, RUN_DATE, scope
    )
    assert values(summary_df)[-1] == ("TOTAL GENERAL", 0, 1, 0, 20_000, 0, -290)


def test_partitions_of_earlier_months_are_pruned(spark, every_class, tmp_path):
    # Spark infers the schema from the first Parquet file's footer, in the April partition.
    earlier_rows = ({"settlement_date": day} for day in ("2025-04-30", "2025-05-30"))
    settlements_df = every_class.add("settlements", *earlier_rows)
    partitioned_path = str(tmp_path / "by_day")
    dated_df = settlements_df.selectExpr("*", "date(settlement_date) AS settlement_day")
    dated_df.write.partitionBy("settlement_day").parquet(partitioned_path)
    tables = Tables(spark, every_class.folder, {"settlements": partitioned_path})
    # Corrupt the May files so the test fails if any of them is read.
    for part in Path(partitioned_path).glob("settlement_day=2025-05-30/part*"):
        part.write_bytes(b"spoilt")
    assert fees.load_latest_details(tables, fees.load_rates(tables)).count() == 2 * 7


def test_audit_of_validated_table_scans_only_latest_month(spark, every_class, output):
    may_row = {"settlement_date": "2025-05-30", "transaction_date": "2025-05-29"}
    every_class.add("settlements", may_row)
    load_validated(every_class, output)
    # Corrupt the May file so the test fails if it is read.
    (part,) = Path(output).glob("accepted/data/*/part=2025-05-30/part*")
    part.write_bytes(b"spoilt")
    tables = Tables(
        spark, every_class.folder, {"settlements": f"stored:{output}/accepted"}
    )
    assert fees.load_latest_details(tables, fees.load_rates(tables)).count() == 2 * 7


def test_large_family_repair_matches_reference_sql(spark, rough_data, monkeypatch):
    monkeypatch.setattr(fee_charges, "LARGE_FAMILY", 5)
    repaired_df = queries.fee_repaired_settlements(spark, rough_data)
    assert "Union" in physical_plan(repaired_df)
    assert_matches_sql(repaired_df, "fee_repaired_settlements", rough_data)


def test_repair_uses_all_facts_in_transaction_family(inputs):
    cancellation = {"transaction_type": "ANULACION_PARCIAL"}
    placeholders = {"mcc_code": "0", "transaction_origin": "-"}
    settlements_df = inputs.add(
        "settlements",
        {"id": 1} | cancellation,
        {"id": 2},
        {"id": 3, "card_brand": "AMEX", "issuer_name": "999999-BCO_GENERICO"},
        {"id": 4, "transaction_code": "no family"} | cancellation,
        {"id": 5, "transaction_code": "alone"} | cancellation,
        {"id": 6, "transaction_code": None},
    )
    facts_df = inputs.add(
        "transaction_facts",
        {"transaction_id": 1} | placeholders,
        {"transaction_id": 1, "transaction_code": "unsettled", "fee_percentage": 2},
        {
            "transaction_id": 1,
            "transaction_code": None,
            "transaction_origin": "Internacional",
        },
        {"transaction_code": "no family", "fee_percentage": 3} | placeholders,
        {"transaction_id": 2, "transaction_code": "alone", "mcc_code": None},
    )
    repaired_df = fee_charges.repair_settlements(settlements_df, facts_df)
    columns = (
        "mcc_code_corrected",
        "transaction_origin",
        "category",
        "theoretical_fee_lookup",
    )
    assert values(repaired_df, "id", *columns) == [
        (1, "5411", "Nacional", "CREDITO", 2),
        (2, "0", "Nacional", "CREDITO", None),
        (3, "0", "Internacional", "INTERNACIONAL", None),
        (4, None, None, "CREDITO", None),
        (5, "0", "Nacional", "CREDITO", None),
        (6, None, None, "CREDITO", None),
    ]


def test_many_to_many_join_key_is_aggregated_without_row_explosion(spark, inputs):
    num_rows = 50_000
    inputs.add(
        "settlements", *[{"gross_amount": 1, "commission_amount": 10}] * num_rows
    )
    inputs.add("transaction_facts", *({"transaction_id": i} for i in range(num_rows)))
    groups_df = queries.fee_applied_groups(spark, inputs.folder)
    assert values(groups_df, "join_key", "trx_count", "sales_volume", "total_fee") == [
        ("12345678-5411-VISA-CREDITO", 1, num_rows**2, 8 * num_rows**2)
    ]


def test_duplicate_rates_duplicate_details_and_multiply_totals(spark, inputs):
    inputs.add("settlements", {"variable_fee_rate": 0})
    inputs.add("transaction_facts", {})
    inputs.add("rate_card", {}, {}, {"end_date": "Infinity"})
    assert (
        values(queries.fee_discrepancies(spark, inputs.folder), "quantified_error")
        == [-145] * 3
    )
    summary_df = queries.fee_error_summary(spark, inputs.folder)
    assert values(summary_df)[-1] == ("TOTAL GENERAL", 3, 30_000, -435, 2)


def test_rate_period_join_includes_bounds_drops_gaps_and_duplicates_overlaps(
    spark, inputs
):
    inputs.add(
        "settlements", *({"transaction_date": f"2025-06-0{day}"} for day in range(1, 7))
    )
    inputs.add("transaction_facts", {})
    inputs.add(
        "rate_card",
        {"start_date": "2025-06-02", "end_date": "2025-06-03"},
        {"start_date": "2025-06-03", "end_date": "2025-06-04"},
        {"start_date": "2025-06-05", "end_date": "INF"},
        {"start_date": "2025-06-06"},
    )
    comparison_df = queries.fee_rate_comparison(spark, inputs.folder)
    assert values(comparison_df, "day(trx_date)") == [2, 3, 3, 4, 6]
    assert values(
        queries.fee_audit_coverage(spark, inputs.folder), "status", "fee_groups"
    ) == [
        ("audited", 3),
        ("no_period", 2),
        ("overlap", 1),
    ]


def test_load_rates_reads_latest_csv_in_folder(inputs, tmp_path):
    folder = tmp_path / "rates"
    header = ",".join(RATE_RECORD_SCHEMA)

    def write_rate_file(name: str, age_seconds: int, text: str) -> None:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8-sig")
        os.utime(folder / name, (10_000 - age_seconds, 10_000 - age_seconds))

    write_rate_file("draft.csv.tmp", 0, header)
    with pytest.raises(FileNotFoundError, match="no CSV"):
        fees.load_rates(inputs, str(folder))
    write_rate_file(
        "z.csv", 9, header.removesuffix(",fee_card_present,fee_card_not_present")
    )
    with pytest.raises(
        MissingColumnsError, match="fee_card_not_present, fee_card_present"
    ):
        fees.load_rates(inputs, str(folder))
    (folder / "z.csv").write_text(f"{header}\n1,1,VISA,CRÉDITO", encoding="latin-1")
    os.utime(folder / "z.csv", (1, 1))
    with pytest.raises(ValueError, match="z.csv is not UTF-8"):
        fees.load_rates(inputs, str(folder))
    record = '007,0742,"VI""SA",X,2025-01-01,inf,"1,45",1.75'
    write_rate_file("2025/a [1] año.CSV", 5, f"{header}\r\n{record}\r\n")
    write_rate_file("2025/b.csv", 5, header)
    rates_df = fees.load_rates(inputs, str(folder))
    assert values(rates_df, "join_key", "fee_card_present") == [
        ('007-0742-VI"SA-X', None)
    ]


@pytest.mark.parametrize("name", ["new.csv", "_new.csv"])
def test_invalid_latest_rate_card_raises_instead_of_falling_back(
    inputs, tmp_path, name
):
    (tmp_path / "old.csv").write_text(",".join(RATE_RECORD_SCHEMA))
    os.utime(tmp_path / "old.csv", (1, 1))
    (tmp_path / name).touch()
    with pytest.raises(ValueError, match="lacks"):
        fees.load_rates(inputs, str(tmp_path))


def test_reexport_overwrites_only_same_run_date(spark, output):
    def export(run_date: date, text: str) -> list:
        details_df = spark.createDataFrame(
            [("MTD", text, 1)], ["audit_scope", "note", "number"]
        )
        return values(fees.export_details(details_df, output, run_date), "note")

    special_chars = ' "ñ", \\ \r\n'
    assert export(date(2025, 6, 1), "kept") == ["kept"]
    assert export(RUN_DATE, "") == [None]
    assert export(RUN_DATE, special_chars) == [special_chars]
    earlier_report = OutboxReport(spark, output, fees.EXPORT_TOPIC, date(2025, 6, 1))
    assert values(earlier_report.attachment("MTD"), "note") == ["kept"]
    export_dir = Path(output, fees.EXPORT_TOPIC, str(RUN_DATE))
    assert sorted(
        file.relative_to(export_dir) for file in export_dir.rglob("fee_*.csv")
    ) == [
        Path("fee_discrepancies_MTD_20250611.csv"),
        Path("fee_discrepancies_diario_20250611.csv"),
    ]


def test_backfill_resumes_with_the_missing_days(spark, inputs, output, stopping):
    def add_settlements(*days: str) -> None:
        rows = ({"variable_fee_rate": 0, "settlement_date": day} for day in days)
        inputs.add("settlements", *rows)

    add_settlements("2025-05-30", "2025-06-02")
    inputs.add("transaction_facts", {})
    inputs.add("rate_card", {})
    rates_df = fees.load_rates(inputs)
    with stopping(1, once_published=True):
        fees.backfill_history(inputs, rates_df, output)
    completed_partitions = StoredTable(spark, output).folders
    add_settlements("2025-06-03")
    history = fees.backfill_history(inputs, rates_df, output)
    assert completed_partitions == {"2025-05-30": history.folders["2025-05-30"]}
    assert assert_matches_sql(history.read(), "fee_audit_backfill", inputs.folder) == 6
    assert fees.backfill_history(inputs, rates_df, output).version == history.version


def test_backfill_fills_gaps_before_and_after_completed_month(inputs, output):
    def add_settlements(*rows: dict) -> None:
        inputs.add("settlements", *({"variable_fee_rate": 0} | row for row in rows))

    inputs.add("transaction_facts", {}, {}, {"transaction_code": None})
    inputs.add("rate_card", {}, {})
    rates_df = fees.load_rates(inputs)
    add_settlements({"settlement_date": None})
    assert fees.backfill_history(inputs, rates_df, output).read().isEmpty()
    add_settlements(
        {"settlement_date": "2025-04-01"}, {"settlement_date": "2025-05-31"}
    )
    completed_partitions = fees.backfill_history(inputs, rates_df, output).folders
    add_settlements(
        *[{"settlement_date": "2025-04-30"}] * 2,
        {"settlement_date": "2025-06-01", "gross_amount": None},
        {"settlement_date": "2025-06-02", "transaction_code": None},
        {"settlement_date": "2025-07-01", "merchant_id": None},
    )
    history = fees.backfill_history(inputs, rates_df, output)
    assert completed_partitions.items() <= history.folders.items()
    assert assert_matches_sql(history.read(), "fee_audit_backfill", inputs.folder) == 11


def test_corrections_post_once_and_ambiguous_rows_go_to_review(
    spark, inputs, output, stopping
):
    overcharged = {"variable_fee_rate": "0.0195", "gross_amount": 1}
    inputs.add(
        "settlements",
        overcharged | {"id": 1},
        overcharged | {"id": 1},
        overcharged | {"id": 2, "gross_amount": "-0.9"},
        overcharged | {"id": 3, "settlement_date": "2025-06-09"},
        {"id": 3},
        overcharged | {"id": 4, "gross_amount": None},
        {"id": 5, "transaction_code": "both channels"},
        overcharged | {"id": 6, "transaction_code": "both channels"},
        overcharged | {"id": 7, "transaction_code": "no channel"},
        {"id": 8, "variable_fee_rate": None},
    )
    inputs.add(
        "transaction_facts",
        {},
        {},
        {"transaction_code": "both channels"},
        {"transaction_code": "both channels", "card_present_flag": "No"},
        {"transaction_code": "no channel", "card_present_flag": None},
    )
    inputs.add("rate_card", {}, {})
    with stopping(1, once_published=True):
        fees.post_corrections(inputs, fees.load_rates(inputs), output)
    corrections_df = fees.post_corrections(inputs, fees.load_rates(inputs), output)
    posted_df = corrections_df.filter("status = 'posted'")
    # Half a cent rounds away from zero, and the tax is applied before rounding.
    assert values(
        posted_df, "id", "100 * net_correction", "100 * taxed_correction"
    ) == [
        (1, 1, 1),
        (2, 0, -1),
    ]
    assert values(StoredTable(spark, f"{output}/review").read(), "id", "reason") == [
        (4, "no_amount"),
        (5, "right_by_another_rate_or_fact"),
        (6, "conflicting_fees"),
        (7, "unknown_channel"),
        (8, "unknown_fee"),
    ]
