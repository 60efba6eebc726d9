-- uses: settlement_upsert
WITH costs AS (
    SELECT id, list_sum([*COLUMNS('^col_')]) AS cost FROM costos_marcas
), payouts AS (
    SELECT *, (SELECT sum(cost) FROM costs c WHERE c.id = s.id) AS cost,
           (SELECT sum(objetivo) FROM objetivos o WHERE o.id = s.id) AS target
    FROM settlement_upsert s
    WHERE merchant_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT merchant_id, strftime(transaction_date, '%Y-%m') AS periodo,
       coalesce(sum(gross_amount), 0)::decimal(28, 2) AS sales_volume,
       coalesce(sum(round(commission_amount / 1.19)::hugeint), 0)::decimal(28, 0) AS net_commission,
       coalesce(sum(cost), 0)::decimal(28, 2) AS brand_cost,
       coalesce(sum(target), 0)::decimal(28, 2) AS target_margin,
       (net_commission - brand_cost)::decimal(28, 2) AS margin,
       margin < target_margin AS below_target
FROM payouts
GROUP BY 1, 2
