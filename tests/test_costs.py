import re
from datetime import date

import pytest

from tests.datasets import assert_matches_sql, values
from tillproof.queries import costs as queries

SINCE = date(2025, 1, 1)


@pytest.fixture
def feeds(inputs):
    inputs.add("settlements", {"id": 1}, {"id": 2, "transaction_type": "VENTA_CUOTAS"})
    inputs.add(
        "costos_marcas",
        *({"id": cost_id, "monto_total": "2.5"} for cost_id in (1, 2, 3)),
    )
    inputs.add(
        "costos_rechazadas",
        {"col_1": 10, "tx_monto": -2500},
        {"col_1": 1, "col_2": 2},
        {"tx_fecha_hora": None, "col_7": 9},
        {"tx_fecha_hora": "2024-12-31 23:59:59"},
    )
    inputs.add(
        "tabla_checkin",
        {"col_1": 1234, "tx_monto": 400},
        {"col_1": 1, "tx_codigo": None},
    )
    return inputs


def test_catalog_reader_sees_complete_snapshot_after_each_refresh(spark, rough_data):
    snapshots_df = queries.cost_catalog_publish(spark, rough_data)
    first_df, second_df = (
        snapshots_df.filter(f"refresh_no = {n}").drop("refresh_no") for n in (1, 2)
    )
    assert (
        0
        < first_df.count()
        < assert_matches_sql(second_df, "cost_consolidation_job", rough_data)
    )
