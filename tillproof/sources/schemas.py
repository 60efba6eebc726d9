"""Schemas of the input tables."""

from tillproof.functions.money import INDEXED_AMOUNT_TYPE, MONEY_TYPE, RATE_TYPE
from tillproof.operators.layouts import Schema


def _build_cost_component_schema(num_components: int) -> Schema:
    return {f"col_{index}": MONEY_TYPE for index in range(1, num_components + 1)}


def _build_authorisation_schema(timestamp_col: str, num_components: int) -> Schema:
    return {
        "tx_codigo": "string",
        "nacionalidad_tx": "string",
        "tarjeta_presente": "string",
        "tx_codigo_mandante": "string",
        timestamp_col: "timestamp_ntz",
        "tx_monto": MONEY_TYPE,
        **_build_cost_component_schema(num_components),
        "fecha_carga": "timestamp_ntz",
    }


SETTLEMENTS_SCHEMA: Schema = {
    "id": "bigint",
    "transaction_code": "string",
    "settlement_date": "timestamp_ntz",
    "transaction_date": "timestamp_ntz",
    "merchant_id": "string",
    "store_id": "string",
    "transaction_type": "string",
    "card_brand": "string",
    "issuer_name": "string",
    "product_category": "string",
    "is_installment": "int",
    "gross_amount": MONEY_TYPE,
    "commission_amount": MONEY_TYPE,
    "variable_fee_rate": RATE_TYPE,
    "fixed_fee_rate": INDEXED_AMOUNT_TYPE,
    "applied_exchange_rate": INDEXED_AMOUNT_TYPE,
}

# Partitioning settlements by this column lets the fee audit scan only the days it covers.
SETTLEMENT_PARTITION_SCHEMA: Schema = {"settlement_day": "date"}
SETTLEMENT_DAY_EXPR = "CAST(settlement_date AS date)"

TRANSACTION_FACTS_SCHEMA: Schema = {
    "transaction_code": "string",
    "transaction_id": "bigint",
    "card_present_flag": "string",
    "mcc_code": "string",
    "transaction_origin": "string",
    "fee_percentage": RATE_TYPE,
}

TARGETS_SCHEMA: Schema = {"id": "bigint", "objetivo": MONEY_TYPE}

BRAND_COSTS_SCHEMA: Schema = {
    "id": "bigint",
    "tarjeta_presente": "string",
    "marca": "string",
    "fecha_tx": "timestamp_ntz",
    "monto_total": MONEY_TYPE,
    "tx_codigo": "string",
    **_build_cost_component_schema(10),
    "fecha_carga": "timestamp_ntz",
}

CONSOLIDATED_SCHEMA: Schema = {
    "fuente": "string",
    "fecha_tx": "timestamp_ntz",
    "monto_venta": MONEY_TYPE,
    "cant_trx": "bigint",
}

SEGMENTATION_SCHEMA: Schema = {
    "rut_comercio": "string",
    "clasificacion_final": "string",
    "ceco_final": "int",
    "segmentacion_final": "string",
    "segmentacion_final_general": "string",
}

# Required columns of every rate-card file. They are read as strings so that leading zeros
# and malformed values reach the audit unchanged.
RATE_RECORD_SCHEMA: Schema = {
    "merchant_identifier": "string",
    "mcc_code": "string",
    "card_brand": "string",
    "product_category": "string",
    "start_date": "string",
    "end_date": "string",
    "fee_card_present": "string",
    "fee_card_not_present": "string",
}

FILE_METADATA_SCHEMA: Schema = {"file_path": "string", "modified_at": "timestamp_ntz"}

REPORT_CELLS_SCHEMA: Schema = {
    "file_path": "string",
    "row_no": "int",
    "year_no": "int",
    "week_no": "int",
    "measure_name": "string",
    "cell_value": "double",
}

INPUT_TABLE_SCHEMAS: dict[str, Schema] = {
    "settlements": SETTLEMENTS_SCHEMA,
    "transaction_facts": TRANSACTION_FACTS_SCHEMA,
    "objetivos": TARGETS_SCHEMA,
    "costos_marcas": BRAND_COSTS_SCHEMA,
    "costos_rechazadas": _build_authorisation_schema("tx_fecha_hora", 7),
    "tabla_checkin": _build_authorisation_schema("fecha_venta", 6),
    "consolidated": CONSOLIDATED_SCHEMA,
    "segmentacion": SEGMENTATION_SCHEMA,
    "lista_comercios": {"rut_comercio": "string"},
    "rate_card": FILE_METADATA_SCHEMA | RATE_RECORD_SCHEMA,
    "weekly_report": REPORT_CELLS_SCHEMA,
    "landing_files": FILE_METADATA_SCHEMA | {"content": "binary"},
}
