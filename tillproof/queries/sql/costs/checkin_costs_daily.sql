SELECT nacionalidad_tx, tarjeta_presente, tx_codigo_mandante, fecha_venta::date AS fecha_tx,
       round(sum(tx_monto) * 0.001)::decimal(28, 0) AS monto_venta, count(tx_codigo) AS cant_tx,
       round(sum(COLUMNS('^col_(\d+)')) * 0.001, 2)::decimal(28, 2) AS "costo_\1"
FROM tabla_checkin
WHERE year(fecha_venta) >= 2025
GROUP BY ALL
