SELECT id, merchant_id, transaction_date, fecha_tx,
       round(commission_amount / 1.19)::decimal(28, 0) AS net_commission,
       coalesce(list_sum([*COLUMNS('^col_')]), 0)::decimal(28, 2) AS brand_cost,
       (net_commission - brand_cost)::decimal(28, 2) AS margin
FROM settlements JOIN costos_marcas USING (id)
WHERE fecha_tx BETWEEN transaction_date - INTERVAL 24 HOURS AND transaction_date + INTERVAL 24 HOURS
