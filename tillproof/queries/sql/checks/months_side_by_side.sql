-- Compares the steps called "booked" and "originals".
SELECT periodo, fuente,
       coalesce(b.amount, 0)::decimal(28, 2) AS venta_creada,
       coalesce(b.transactions, 0)::bigint AS trx_creada,
       coalesce(round(o.amount), 0)::decimal(28, 2) AS venta_original,
       coalesce(o.transactions, 0) AS trx_original,
       (venta_original - venta_creada)::decimal(28, 2) AS diferencia_venta,
       trx_original - trx_creada AS diferencia_trx
FROM (SELECT strftime(fecha_tx, '%Y-%m') AS periodo, fuente, sum(monto_venta) AS amount,
             sum(cant_trx) AS transactions
      FROM booked GROUP BY ALL) b
FULL JOIN (SELECT strftime(tx_time, '%Y-%m') AS periodo, fuente, sum(amount) AS amount,
                  count(tx_codigo) AS transactions
           FROM originals GROUP BY ALL) o USING (periodo, fuente)
