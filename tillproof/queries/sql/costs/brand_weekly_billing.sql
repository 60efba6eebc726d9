-- uses: cost_ledger_load
WITH weeks AS (
    SELECT calendar, brand, bill_date, count(*) AS cost_rows,
           sum(if(fuente = 'ADQ', total_cost, 0))::decimal(28, 2) AS sales_cost,
           sum(if(fuente = 'RECHAZOS', total_cost, 0))::decimal(28, 2) AS rejection_cost,
           sum(if(fuente = 'CHECKIN', total_cost, 0))::decimal(28, 2) AS checkin_cost,
           sum(total_cost)::decimal(28, 2) AS total_cost
    FROM (SELECT *, unnest(['sunday', 'thursday_cutoff']) AS calendar,
                 unnest([billing_date, billing_date_2]) AS bill_date
          FROM cost_ledger_load)
    GROUP BY ALL
)
SELECT w.*, (w.total_cost - p.total_cost)::decimal(28, 2) AS weekly_change
FROM weeks w LEFT JOIN weeks p
  ON p.calendar = w.calendar AND p.brand IS NOT DISTINCT FROM w.brand
 AND p.bill_date = w.bill_date - 7
