-- uses: rate_snapshots
SELECT merchant AS merchant_identifier, field, written, count(*) AS records
FROM (SELECT *, merchant_identifier AS merchant
      FROM rate_card JOIN rate_snapshots USING (file_path, modified_at)
      WHERE step = (SELECT max(step) FROM rate_snapshots))
UNPIVOT INCLUDE NULLS (written FOR field IN (
    merchant_identifier, mcc_code, card_brand, product_category, start_date, end_date,
    fee_card_present, fee_card_not_present))
WHERE CASE WHEN written IS NULL THEN true
           WHEN field = 'end_date' AND written IN ('inf', 'infinity', 'Inf', 'Infinity') THEN false
           WHEN field LIKE '%date' THEN try_cast(written AS date)::varchar IS DISTINCT FROM written
                                        OR length(written) <> 10
           WHEN field LIKE 'fee%' THEN NOT regexp_full_match(written, '-?[0-9]{1,3}(\.[0-9]{1,6})?')
      END
GROUP BY ALL
