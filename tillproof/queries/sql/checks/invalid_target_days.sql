-- uses: target_pairs
SELECT id_comercio, day::varchar AS periodo, sum(p.objetivo)::decimal(28, 2) AS objetivo,
       count(transaction_code) AS cantidad_tx, if(count(p.objetivo) = 0, 'NULL', 'BELOW')
           AS violation
FROM target_pairs p
WHERE coalesce(p.objetivo, 0) < 1
GROUP BY ALL
