WITH ids AS (
    SELECT 'settlements' AS source_table, merchant_id AS raw_id FROM settlements
    UNION ALL SELECT 'segmentacion', rut_comercio FROM segmentacion
    UNION ALL SELECT 'lista_comercios', rut_comercio FROM lista_comercios
), parts AS (
    SELECT *, replace(regexp_replace(raw_id, '[-. ]', '', 'g'), 'k', 'K') AS bare,
           if(regexp_full_match(bare, '[0-9]+[0-9K]'), left(bare, -1), NULL) AS body
    FROM ids
    WHERE raw_id IS NOT NULL
), checked AS (
    SELECT *, body || '-' || right(bare, 1) AS clean_id,
           11 - mod(list_sum(list_transform(
               range(length(body)), lambda i: body[-i - 1]::int * (2 + mod(i, 6)))), 11) AS digit
    FROM parts
)
SELECT source_table, raw_id, clean_id,
       CASE WHEN clean_id IS NULL THEN 'malformed'
            WHEN right(bare, 1) <>
                CASE digit WHEN 10 THEN 'K' WHEN 11 THEN '0' ELSE digit::varchar END
            THEN 'bad_check_digit'
            WHEN clean_id <> raw_id THEN 'reformatted' ELSE 'ok' END AS status,
       count(*) AS row_count
FROM checked
GROUP BY ALL
