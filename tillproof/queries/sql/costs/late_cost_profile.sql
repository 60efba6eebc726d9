-- uses: cost_ledger_load
SELECT fuente, billing_date, count(*) AS cost_rows, count(*) FILTER (is_late) AS late_rows,
       sum(if(is_late, total_cost, 0))::decimal(28, 2) AS late_cost,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag,
       list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_lag,
       max(days) AS max_lag
FROM (SELECT *, (fecha_carga::date - tx_time::date)::int AS days,
             fecha_carga::date > billing_date AS is_late
      FROM cost_ledger_load)
GROUP BY fuente, billing_date
