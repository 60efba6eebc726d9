-- uses: cost_ledger_load, settlement_upsert
WITH direct AS (
    SELECT strftime(fecha_tx, '%Y-%m') AS periodo, marca AS brand, ceco_final, count(*) AS direct_rows,
           coalesce(sum(cost), 0) AS direct_cost
    FROM (SELECT *, list_sum([*COLUMNS('^col_')]) AS cost FROM costos_marcas WHERE fecha_tx IS NOT NULL)
    JOIN settlement_upsert USING (id)
    JOIN (SELECT rut_comercio AS merchant_id, min(ceco_final) AS ceco_final FROM segmentacion GROUP BY 1)
         USING (merchant_id)
    WHERE ceco_final IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT strftime(tx_time, '%Y-%m') AS periodo, brand, sum(total_cost) AS month_cost
    FROM cost_ledger_load GROUP BY ALL
), claims AS (
    SELECT m.periodo, m.brand, ceco_final, coalesce(d.direct_rows, 0) AS direct_rows,
           coalesce(d.direct_cost, 0) AS direct_cost, coalesce(d.direct_rows, 1) AS part,
           coalesce(sum(d.direct_rows) OVER pool, 1) AS parts,
           (100 * (month_cost - coalesce(sum(d.direct_cost) OVER pool, 0)))::hugeint AS cents
    FROM months m LEFT JOIN direct d ON d.periodo = m.periodo AND d.brand IS NOT DISTINCT FROM m.brand
    WINDOW pool AS (PARTITION BY m.periodo, m.brand)
), floors AS (
    SELECT *, (cents * part % parts + parts) % parts AS remainder, (cents * part - remainder) // parts AS whole
    FROM claims
), shares AS (
    SELECT *, whole + (row_number() OVER (PARTITION BY periodo, brand ORDER BY remainder DESC, ceco_final)
                       <= sum(remainder) OVER (PARTITION BY periodo, brand) // parts)::int AS share
    FROM floors
)
SELECT periodo, brand, ceco_final, direct_rows, direct_cost::decimal(28, 2) AS direct_cost,
       (share::decimal(28, 0) * 0.01)::decimal(28, 2) AS shared_cost,
       (shares.direct_cost + shared_cost)::decimal(28, 2) AS total_cost
FROM shares
