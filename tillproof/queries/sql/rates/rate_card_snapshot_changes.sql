-- uses: rate_snapshots
WITH entries AS (
    SELECT step,
           struct_pack(merchant_identifier, mcc_code, card_brand, product_category, start_date)
               AS entry,
           list_sort(list(DISTINCT [end_date, fee_card_present, fee_card_not_present])) AS terms
    FROM rate_card JOIN rate_snapshots USING (file_path, modified_at)
    GROUP BY ALL
)
SELECT file_path, modified_at, unnest(coalesce(newer.entry, older.entry)),
       CASE WHEN older.step IS NULL THEN 'added' WHEN newer.step IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type
FROM entries newer
FULL JOIN entries older ON newer.step = older.step + 1 AND newer.entry IS NOT DISTINCT
    FROM older.entry
JOIN rate_snapshots s ON s.step = coalesce(newer.step, older.step + 1)
WHERE s.step > 1 AND newer.terms IS DISTINCT FROM older.terms
