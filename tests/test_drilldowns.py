"""Edge-case tests for the alert drill-down queries, with hand-computed expected values."""

from dataclasses import asdict

from tests.datasets import values
from tillproof.plans.classification import EXPECTED_CONFIG
from tillproof.queries import checks
from tillproof.sources.schemas import INPUT_TABLE_SCHEMAS


def test_daily_amount_mismatch_threshold_is_one_thousand(spark, inputs):
    consolidated_totals = {2: (0, 0), 3: (1, 2), 4: (1, 1), 5: (1, 1)}
    source_amounts = {1: None, 3: 9000, 4: 2000, 5: "1999.99"}
    inputs.add(
        "consolidated",
        *(
            dict(
                fuente="CHECKIN",
                fecha_tx=f"2025-06-0{day}",
                monto_venta=amount,
                cant_trx=count,
            )
            for day, (amount, count) in consolidated_totals.items()
        ),
    )
    checkins = (
        {"fecha_venta": f"2025-06-0{d} 23:59", "tx_monto": a}
        for d, a in source_amounts.items()
    )
    inputs.add("tabla_checkin", *checkins)
    inputs.add("costos_rechazadas")
    daily_df = checks.reconciliation_daily_drilldown(spark, inputs.folder)
    assert values(
        daily_df, "day(fecha)", "kind", "diferencia_venta", "diferencia_trx"
    ) == [
        (1, "only_original", 0, 1),
        (2, "only_consolidated", 0, 0),
        (3, "count", 8, -1),
        (4, "amount", 1, 0),
    ]


def test_zero_is_a_low_target_and_one_is_valid(spark, inputs):
    targets = [None, "-0.01", 0, "0.99", 1]
    inputs.add("objetivos", *({"objetivo": target} for target in targets))
    excluded = {"transaction_type": "REVERSA_TIPO_C"}
    inputs.add(
        "settlements", {}, {"transaction_code": None}, {"id": 2}, {"id": 3}, excluded
    )
    causes_df = checks.invalid_target_causes(spark, inputs.folder)
    assert values(causes_df) == [("12345678-5", "2025-06", 12, 2, 2, 2, 4, 10 / 12)]


def test_null_attribute_is_mismatch_and_duplicate_rows_count_once(spark, inputs):
    valid_attrs = asdict(EXPECTED_CONFIG)
    inputs.add(
        "lista_comercios",
        *({"rut_comercio": name} for name in ["a", "a", "b", "c", None]),
    )
    inputs.add(
        "segmentacion",
        *[valid_attrs | {"rut_comercio": "a"}] * 2,
        *[valid_attrs | {"rut_comercio": "b", "ceco_final": None}] * 2,
        valid_attrs | {"rut_comercio": "b", "segmentacion_final_general": "General"},
    )
    assert values(checks.listed_merchant_attributes(spark, inputs.folder)) == [
        ("a", 1, 0, 0, 0, 0, "ok"),
        ("b", 2, 0, 1, 0, 1, "wrong"),
        ("c", 0, 0, 0, 0, 0, "absent"),
    ]


def test_exposure_uses_min_cost_centre_of_misclassified_rows(spark, inputs):
    centres = [("a", 7), ("a", 5), ("a", None), ("b", None)]
    inputs.add("lista_comercios", {"rut_comercio": "a"}, {"rut_comercio": "b"})
    inputs.add(
        "segmentacion",
        asdict(EXPECTED_CONFIG) | {"rut_comercio": "a"},
        *(
            {"rut_comercio": m, "ceco_final": c, "clasificacion_final": "Otra"}
            for m, c in centres
        ),
    )
    inputs.add(
        "settlements",
        *[{"merchant_id": "a", "commission_amount": 3}] * 2,
        {"merchant_id": "a", "settlement_date": None},
        {"merchant_id": "b", "gross_amount": None, "commission_amount": None},
    )
    assert values(checks.misclassified_sales_exposure(spark, inputs.folder)) == [
        (None, "2025-06", 1, 1, 0, 0),
        (5, "2025-06", 1, 2, 20_000, 6),
    ]


def test_spelling_variants_differ_only_in_case_accents_or_spaces(spark, inputs):
    for table in INPUT_TABLE_SCHEMAS:
        inputs.add(table)
    flags = ["Si", "Si", "Sí", "SI ", "Sin", "No", "NO", None]
    inputs.add("transaction_facts", *({"card_present_flag": flag} for flag in flags))
    variants_df = checks.label_spelling_variants(spark, inputs.folder)
    assert values(variants_df, "label", "usual_label") == [
        ("No", "NO"),
        ("SI ", "Si"),
        ("Sí", "Si"),
    ]
