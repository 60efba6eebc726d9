-- uses: sales_costs_daily, rejection_costs_daily, checkin_costs_daily
WITH stacked AS (
    SELECT * REPLACE ('VENTA' AS tipo_tx), 'ADQ' AS fuente FROM sales_costs_daily
    UNION ALL
    SELECT 'RECHAZOS', *, 0, 0, 0, 0, 'RECHAZOS' FROM rejection_costs_daily
    UNION ALL
    SELECT 'CHECKIN', *, 0, 0, 0, 0, 'CHECKIN' FROM checkin_costs_daily
)
SELECT tipo_tx, nacionalidad_tx, tarjeta_presente, marca AS tx_codigo_mandante, fecha_tx,
       monto_venta, cant_trx, COLUMNS('^costo_')::decimal(28, 2), fuente,
       date_trunc('week', fecha_tx)::date + 6 AS billing_date, fecha_tx AS fecha_contable,
       month(fecha_tx)::int AS fecha_visa,
       date_trunc('week', fecha_tx + 3)::date + 6 AS billing_date_2
FROM stacked
