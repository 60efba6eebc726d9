-- uses: fee_discrepancies
WITH RECURSIVE months AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY periodo) AS step
    FROM (SELECT merchant_id, strftime(trx_date, '%Y-%m') AS periodo,
                 round(coalesce(sum(quantified_error), 0), 2)::decimal(28, 2) AS net_error
          FROM fee_discrepancies GROUP BY ALL)
), carried AS (
    SELECT *, 0::decimal(28, 2) AS carried_in FROM months WHERE step = 1
    UNION ALL
    SELECT m.*, least(c.carried_in + c.net_error, 0)::decimal(28, 2)
    FROM carried c JOIN months m ON m.merchant_id = c.merchant_id AND m.step = c.step + 1
)
SELECT * EXCLUDE (step),
       greatest(carried_in + net_error, 0)::decimal(28, 2) AS refund,
       least(carried_in + net_error, 0)::decimal(28, 2) AS carried_out
FROM carried
