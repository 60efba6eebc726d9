-- uses: source_reconciliation_job
SELECT c.*, false AS repaired
FROM consolidated c ANTI JOIN source_reconciliation_job r
  ON r.periodo = strftime(c.fecha_tx, '%Y-%m') AND r.fuente IS NOT DISTINCT FROM c.fuente
UNION ALL
SELECT o.fuente, tx_time::date::timestamp, round(sum(amount), 2)::decimal(18, 2),
    count(tx_codigo), true
FROM originals o SEMI JOIN source_reconciliation_job r
  ON r.periodo = strftime(o.tx_time, '%Y-%m') AND r.fuente = o.fuente
GROUP BY ALL
