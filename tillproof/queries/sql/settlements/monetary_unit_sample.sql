-- uses: settlement_upsert
WITH running AS (
    SELECT id, merchant_id, gross_amount,
           sum(abs(gross_amount)) OVER (ORDER BY id)::decimal(28, 2) AS running_amount
    FROM settlement_upsert
    WHERE gross_amount <> 0
), points AS (
    SELECT (2 * k - 1)::decimal(4, 0) * (SELECT max(running_amount) FROM running) * 0.001 AS point
    FROM range(1, 501) t(k)
)
SELECT running.*, count(*)::int AS hits
FROM points ASOF JOIN running ON point <= running_amount
GROUP BY ALL
