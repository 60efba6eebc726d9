SELECT id,
       CASE WHEN c.n IS NULL THEN 'no_cost' WHEN s.n IS NULL THEN 'no_settlement'
            WHEN s.n > 1 OR c.n > 1 THEN 'repeated'
            WHEN s.amount IS DISTINCT FROM c.amount THEN 'amount_differs'
            WHEN s.day IS DISTINCT FROM c.day THEN 'day_differs' END AS status,
       coalesce(s.n, 0) AS settlement_rows, coalesce(c.n, 0) AS cost_rows,
       s.amount AS settled_amount, c.amount AS costed_amount
FROM (SELECT id, count(*) AS n, max(gross_amount) AS amount, max(transaction_date)::date AS day
      FROM settlements GROUP BY id) s
FULL JOIN (SELECT id, count(*) AS n, max(monto_total) AS amount, max(fecha_tx)::date AS day
           FROM costos_marcas GROUP BY id) c USING (id)
WHERE status IS NOT NULL
