-- uses: cost_ledger_load
SELECT grouping(fuente, brand, tarjeta_presente, periodo)::int AS subtotal_code,
       fuente, brand, tarjeta_presente, periodo, count(tx_codigo) AS cant_trx,
       coalesce(sum(amount), 0)::decimal(28, 2) AS amount,
       coalesce(sum(total_cost), 0)::decimal(28, 2) AS total_cost
FROM (SELECT *, strftime(tx_time, '%Y-%m') AS periodo FROM cost_ledger_load)
GROUP BY CUBE (fuente, brand, tarjeta_presente, periodo)
