"""Tests for the data quality alerts, the check runner and the repair jobs."""

from datetime import date
from decimal import Decimal
from pathlib import Path

from tests.datasets import values
from tillproof.jobs import alerts, repairs
from tillproof.jobs.daily_checks import run_checks
from tillproof.plans import classification, reconciliation, targets
from tillproof.plans.cost_feeds import read_feeds
from tillproof.sources.bulletins import OutboxReport
from tillproof.sources.stored_tables import StoredTable

RUN_DATE = date(2025, 6, 10)
SINCE = date(2025, 1, 1)
EXPECTED_CLASS = classification.EXPECTED_CONFIG.clasificacion_final


def add_bookings(inputs) -> None:
    """Add test data where January reconciles, February differs only in amount, and March to June in count."""
    booked_totals = {"01": (3, 2), "02": (9, 2), "03": (1, 1), "05": (4, 2)}
    source_amounts = {
        "01": [1500, 1500],
        "02": [1500, 1500],
        "03": [1250, 1250],
        "04": [1000],
    }
    inputs.add(
        "consolidated",
        *(
            dict(
                fuente="RECHAZOS",
                fecha_tx=f"2025-{month}-05",
                monto_venta=sales,
                cant_trx=count,
            )
            for month, (sales, count) in booked_totals.items()
        ),
        {"cant_trx": 1},
        {"cant_trx": 7, "fecha_tx": None},
    )
    inputs.add(
        "costos_rechazadas",
        *(
            {"tx_fecha_hora": f"2025-{month}-09 10:00", "tx_monto": amount}
            for month, amounts in source_amounts.items()
            for amount in amounts
        ),
    )
    inputs.add("tabla_checkin")


def add_segments(inputs) -> None:
    rows = [
        ("a", "Otra", 1),
        ("a", "Otra", 1),
        ("a", "Otra", 2),
        ("a", EXPECTED_CLASS, 0),
    ]
    rows += [
        ("b", EXPECTED_CLASS, 5),
        ("c", None, 1),
        ("unlisted", "Otra", 1),
        (None, "Otra", 1),
    ]
    columns = ("rut_comercio", "clasificacion_final", "ceco_final")
    inputs.add("segmentacion", *(dict(zip(columns, row)) for row in rows))
    inputs.add(
        "lista_comercios",
        *({"rut_comercio": name} for name in ["a", "a", "b", "c", None]),
    )


def test_only_count_mismatches_trigger_source_alert(spark, inputs, output):
    add_bookings(inputs)
    mismatched_months = alerts.check_sources(inputs, output, RUN_DATE, SINCE)
    expected = [
        ("2025-03", 2, 1),
        ("2025-04", 1, 1),
        ("2025-05", -4, -2),
        ("2025-06", 0, -1),
    ]
    assert (
        values(mismatched_months, "periodo", "diferencia_venta", "diferencia_trx")
        == expected
    )
    attachment_df = OutboxReport(
        spark, output, "source_reconciliation", RUN_DATE
    ).attachment("months")
    assert [row.periodo for row in attachment_df.collect()] == [
        month for month, *_ in expected
    ]


def test_no_alert_without_violations(spark, inputs, output):
    add_bookings(inputs)
    assert alerts.check_sources(inputs, output, RUN_DATE, date(2025, 7, 1)).isEmpty()
    assert not OutboxReport(spark, output, "source_reconciliation", RUN_DATE).contents


def test_targets_are_validated_per_row_and_reported_by_violation_type(
    spark, inputs, output
):
    targets_by_id = {
        1: [None],
        2: [],
        3: [0.6, 0.7],
        4: [None, 0.5, 2],
        5: [1],
        6: [0.5],
        7: [0.5],
    }
    inputs.add(
        "settlements",
        *(
            {"id": row_id, "merchant_id": merchant_id}
            for row_id, merchant_id in enumerate("aabcd", 1)
        ),
        {"id": 6, "merchant_id": "e", "transaction_code": None},
        {"id": 7, "merchant_id": "f", "transaction_type": "REVERSA_TIPO_C"},
        {"id": 7, "merchant_id": "g", "transaction_type": None},
        {"id": 7, "merchant_id": "h", "transaction_date": "2025-06-11"},
    )
    inputs.add(
        "objetivos",
        *(
            {"id": n, "objetivo": target}
            for n in targets_by_id
            for target in targets_by_id[n]
        ),
    )
    assert values(alerts.check_targets(inputs, output, RUN_DATE).drop("periodo")) == [
        ("a", None, 2, "NULL"),
        ("b", Decimal("1.3"), 2, "BELOW"),
        ("c", Decimal("0.5"), 2, "BELOW"),
        ("e", Decimal("0.5"), 0, "BELOW"),
    ]
    alert = OutboxReport(spark, output, "invalid_targets_2025-06", RUN_DATE)
    assert alert.contents["title"].endswith("Junio 2025")
    facts = {"excluded_types": sorted(targets.EXCLUDED_TYPES), "merchants": None}
    facts["lowest_valid"] = "1"
    assert alert.contents["facts"] == facts | {"null_rows": 1, "below_rows": 3}
    assert values(alert.attachment("null"), "id_comercio") == ["a"]

    alerts.check_targets(inputs, output, RUN_DATE, merchants=["b"])
    assert (
        OutboxReport(spark, output, "invalid_targets_2025-06", RUN_DATE).contents
        == alert.contents
    )
    (filtered_topic_dir,) = Path(output).glob("invalid_targets_2025-06-*")
    alert = OutboxReport(spark, output, filtered_topic_dir.name, RUN_DATE)
    assert alert.contents["facts"] == facts | {
        "null_rows": 0,
        "below_rows": 1,
        "merchants": ["b"],
    }


def test_empty_lists_select_no_merchant_and_exclude_no_type(inputs):
    settlements_df = inputs.add("settlements", {}, {"transaction_type": None})
    assert (
        targets.filter_eligible_transactions(settlements_df, merchants=[]).count() == 0
    )
    assert (
        targets.filter_eligible_transactions(settlements_df, excluded_types=[]).count()
        == 2
    )


def test_classification_alert_includes_expected_config_and_is_idempotent(
    spark, inputs, output
):
    add_segments(inputs)
    misclassified_df = alerts.check_classification(inputs, output, RUN_DATE)
    assert values(misclassified_df, "rut_comercio", "ceco_final") == [
        ("a", 1),
        ("a", 2),
    ]
    first_report = OutboxReport(
        spark, output, "merchant_classification", RUN_DATE
    ).contents
    assert first_report["facts"]["rows"] == 2
    assert list(first_report["facts"]["expected"].values()) == [
        EXPECTED_CLASS,
        0,
        "SEGMENTO X",
        "GENERAL",
    ]
    alerts.check_classification(inputs, output, RUN_DATE)
    assert (
        OutboxReport(spark, output, "merchant_classification", RUN_DATE).contents
        == first_report
    )


def test_restart_reruns_only_unfinished_checks(spark, output):
    calls = []

    def make_check(name: str, violation_count: int):
        def run():
            calls.append(name)
            if name == "flaky" and calls.count(name) == 1:
                raise OSError("no feed")
            return spark.range(violation_count)

        return run

    checks = {
        name: make_check(name, n)
        for name, n in {"flaky": 2, "quiet": 0, "loud": 3}.items()
    }
    columns = ("check_name", "violations", "fired", "error")
    finished = [("loud", 3, True, None), ("quiet", 0, False, None)]
    status = run_checks(spark, checks, output, RUN_DATE)
    assert values(status, *columns) == [
        ("flaky", None, None, "OSError: no feed"),
        *finished,
    ]
    for _ in range(2):
        status = run_checks(spark, checks, output, RUN_DATE)
        assert values(status, *columns) == [("flaky", 2, True, None), *finished]
    assert sorted(calls) == ["flaky", "flaky", "loud", "quiet"]


def test_crash_before_status_write_does_not_duplicate_violations(
    spark, output, stopping
):
    checks = {"loud": lambda: spark.range(3)}
    with stopping(2):
        run_checks(spark, checks, output, RUN_DATE)
    run_checks(spark, checks, output, RUN_DATE)
    assert run_checks(spark, checks, output, date(2025, 6, 11)).count() == 1
    assert StoredTable(spark, f"{output}/violations/loud").read().count() == 2 * 3


def test_repair_recovers_from_crash_and_resolves_all_mismatches(
    spark, inputs, output, stopping
):
    add_bookings(inputs)
    source_feeds = read_feeds(inputs, reconciliation.RECONCILED_FEEDS)

    def run_repair() -> StoredTable:
        table = repairs.get_or_create_consolidated(
            inputs.read("consolidated"), f"{output}/table"
        )
        repairs.repair_consolidated(table, source_feeds, f"{output}/replaced", SINCE)
        return table

    with stopping(3):
        run_repair()
    assert (
        values(StoredTable(spark, f"{output}/table").read(), "repaired") == [False] * 6
    )
    table = run_repair()
    assert reconciliation.find_mismatched_months(
        table.read(), source_feeds, SINCE
    ).isEmpty()
    assert values(table.read().filter("repaired"), "monto_venta") == [1, Decimal("2.5")]
    assert values(
        StoredTable(spark, f"{output}/replaced").read(), "month(fecha_tx)"
    ) == [3, 5, 6]
    assert run_repair().version == table.version


def test_correction_recovers_from_crash_and_archives_replaced_rows(
    spark, inputs, output, stopping
):
    add_segments(inputs)

    def run_correction() -> StoredTable:
        table = repairs.get_or_create_segmentation(
            inputs.read("segmentacion"), f"{output}/table"
        )
        repairs.correct_segmentation(
            table, inputs.read("lista_comercios"), f"{output}/replaced"
        )
        return table

    with stopping(3):
        run_correction()
    table = run_correction()
    assert values(table.read().filter("rut_comercio = 'a'")) == [
        ("a", EXPECTED_CLASS, 0, "SEGMENTO X", "GENERAL", True)
    ]
    assert values(StoredTable(spark, f"{output}/replaced").read(), "ceco_final") == [
        0,
        1,
        1,
        2,
    ]
    assert run_correction().version == table.version
