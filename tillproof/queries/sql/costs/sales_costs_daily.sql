SELECT transaction_type AS tipo_tx,
       if(issuer_name = '999999-BCO_X', 'Internacional', 'Nacional') AS nacionalidad_tx,
       tarjeta_presente, marca, fecha_tx::date AS fecha_tx,
       round(sum(monto_total))::decimal(28, 0) AS monto_venta, count(tx_codigo) AS cant_trx,
       sum(COLUMNS('^col_(\d+)'))::decimal(28, 2) AS "costo_\1"
FROM costos_marcas JOIN settlements USING (id)
WHERE year(fecha_tx) >= 2025
GROUP BY ALL
