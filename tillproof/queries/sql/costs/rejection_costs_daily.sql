WITH costs AS (
    SELECT *, col_1 + col_2 AS costo_1, col_3 AS costo_2, col_4 AS costo_3, col_5 AS costo_4,
           col_6 AS costo_5, col_7 AS costo_6
    FROM costos_rechazadas
)
SELECT nacionalidad_tx, tarjeta_presente, tx_codigo_mandante, tx_fecha_hora::date AS fecha_tx,
       round(sum(tx_monto) * 0.001)::decimal(28, 0) AS monto_venta, count(tx_codigo) AS cant_tx,
       round(sum(COLUMNS('^costo_')))::decimal(28, 0)
FROM costs
WHERE year(tx_fecha_hora) >= 2025
GROUP BY ALL
