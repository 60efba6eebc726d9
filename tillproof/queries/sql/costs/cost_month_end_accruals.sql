-- uses: cost_ledger_load
WITH costs AS (
    SELECT fuente, brand, total_cost, strftime(tx_time, '%Y-%m') AS incurred_in,
           strftime(billing_date_2, '%Y-%m') AS billed_in
    FROM cost_ledger_load
), months AS (
    SELECT DISTINCT fuente, brand, unnest([incurred_in, billed_in]) AS periodo FROM costs
)
SELECT m.*,
       sum(if(incurred_in = periodo, total_cost, 0))::decimal(28, 2) AS incurred,
       sum(if(billed_in = periodo, total_cost, 0))::decimal(28, 2) AS billed,
       sum(if(incurred_in <= periodo AND billed_in > periodo, total_cost, 0))::decimal(28, 2)
           AS accrued
FROM months m JOIN costs c ON c.fuente = m.fuente AND c.brand IS NOT DISTINCT FROM m.brand
GROUP BY ALL
