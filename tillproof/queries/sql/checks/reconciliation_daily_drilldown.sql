-- uses: booked_rows, reconciled_feeds
SELECT fecha, fuente,
       CASE WHEN b.fecha IS NULL THEN 'only_original'
            WHEN o.fecha IS NULL THEN 'only_consolidated'
            WHEN o.transactions <> coalesce(b.transactions, 0) THEN 'count'
            WHEN abs(coalesce(o.amount, 0) - coalesce(b.amount, 0)) >= 1 THEN 'amount' END AS kind,
       coalesce(b.amount, 0)::decimal(28, 2) AS venta_creada,
       coalesce(b.transactions, 0)::bigint AS trx_creada,
       coalesce(o.amount, 0)::decimal(28, 5) AS venta_original,
       coalesce(o.transactions, 0) AS trx_original,
       (venta_original - venta_creada)::decimal(28, 5) AS diferencia_venta,
       trx_original - trx_creada AS diferencia_trx
FROM (SELECT fecha_tx::date AS fecha, fuente, sum(monto_venta)::decimal(28, 2) AS amount,
             sum(cant_trx) AS transactions
      FROM booked_rows GROUP BY ALL) b
FULL JOIN (SELECT tx_time::date AS fecha, fuente, sum(amount)::decimal(28, 5) AS amount,
                  count(tx_codigo) AS transactions
           FROM reconciled_feeds GROUP BY ALL) o USING (fecha, fuente)
WHERE kind IS NOT NULL
