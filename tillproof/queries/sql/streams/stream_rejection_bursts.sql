WITH windows AS (
    SELECT tx_codigo_mandante, window_start, window_start + INTERVAL 1 HOUR AS window_end,
           count(*) AS rejections, sum(cost)::decimal(28, 2) AS total_cost
    FROM (SELECT tx_codigo_mandante, coalesce(list_sum([*COLUMNS('^col_')]), 0) AS cost,
                 time_bucket(INTERVAL 15 MINUTES, tx_fecha_hora)
                     - to_minutes(unnest([0, 15, 30, 45])) AS window_start
          FROM costos_rechazadas WHERE tx_fecha_hora IS NOT NULL)
    GROUP BY ALL
)
SELECT w.*, w.rejections >= 10 AND w.rejections >= 5 * coalesce(p.rejections, 0) AS burst
FROM windows w LEFT JOIN windows p
  ON p.tx_codigo_mandante IS NOT DISTINCT FROM w.tx_codigo_mandante
 AND p.window_end = w.window_start
