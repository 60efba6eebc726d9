-- uses: cost_ledger_load
SELECT fuente, tx_time, tx_codigo, amount * if(fuente = 'ADQ', 1.000, 0.001) AS amount
FROM cost_ledger_load
WHERE year(tx_time) >= 2025
