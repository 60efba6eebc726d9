WITH stacked AS (
    SELECT 'ADQ' AS fuente, tx_codigo, marca AS brand, tarjeta_presente, fecha_tx AS tx_time,
           monto_total AS amount, [*COLUMNS('^col_')] AS total_cost, fecha_carga
    FROM costos_marcas
    UNION ALL
    SELECT 'RECHAZOS', tx_codigo, tx_codigo_mandante, tarjeta_presente, tx_fecha_hora, tx_monto,
           [*COLUMNS('^col_')], fecha_carga
    FROM costos_rechazadas
    UNION ALL
    SELECT 'CHECKIN', tx_codigo, tx_codigo_mandante, tarjeta_presente, fecha_venta, tx_monto,
           [*COLUMNS('^col_')], fecha_carga
    FROM tabla_checkin
)
SELECT * REPLACE (coalesce(list_sum(total_cost), 0)::decimal(28, 2) AS total_cost),
       date_trunc('week', tx_time)::date + 6 AS billing_date,
       date_trunc('week', tx_time::date + 3)::date + 6 AS billing_date_2
FROM stacked
WHERE tx_time IS NOT NULL
