-- uses: rate_card_current
WITH periods AS (
    SELECT * FROM rate_card_current WHERE join_key IS NOT NULL AND start_date <= end_date
), turning_days AS (
    SELECT DISTINCT join_key, unnest([start_date - 1, start_date, end_date, end_date + 1]) AS day,
           min(start_date) OVER (PARTITION BY join_key) AS first_day,
           max(end_date) OVER (PARTITION BY join_key) AS last_day
    FROM periods
), counted AS (
    SELECT d.join_key, day, count(*) FILTER (day BETWEEN start_date AND end_date) AS rates,
           ['gap', 'fine', 'overlap'][least(rates, 2) + 1] AS kind
    FROM turning_days d JOIN periods USING (join_key)
    WHERE day BETWEEN first_day AND last_day
    GROUP BY 1, 2
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY join_key ORDER BY day)
              - row_number() OVER (PARTITION BY join_key, kind ORDER BY day) AS run
    FROM counted
)
SELECT join_key, min(day) AS from_date, max(day) AS to_date, kind, max(rates) AS max_rates
FROM runs
WHERE kind <> 'fine'
GROUP BY join_key, kind, run
