WITH RECURSIVE stores AS (
    SELECT DISTINCT merchant_id, store_id FROM settlements WHERE merchant_id IS NOT NULL
), neighbours AS MATERIALIZED (
    SELECT DISTINCT a.merchant_id AS here, b.merchant_id AS there
    FROM stores a JOIN stores b USING (store_id)
), reached(merchant_id, hops, nearest_listed) USING KEY (merchant_id) AS (
    SELECT DISTINCT rut_comercio, 0, rut_comercio
        FROM lista_comercios WHERE rut_comercio IS NOT NULL
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_listed)
    FROM reached JOIN neighbours ON here = merchant_id
    WHERE there NOT IN (SELECT merchant_id FROM recurring.reached)
    GROUP BY there
)
SELECT * FROM reached
