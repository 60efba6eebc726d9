-- uses: rate_snapshots
WITH versions AS (
    SELECT DISTINCT step,
           struct_pack(merchant_identifier, mcc_code, card_brand, product_category, start_date,
                       end_date, fee_card_present, fee_card_not_present) AS version
    FROM rate_card JOIN rate_snapshots USING (file_path, modified_at)
), runs AS (
    SELECT version, min(step) AS first_step, max(step) AS last_step
    FROM (SELECT *, step - row_number() OVER (PARTITION BY version ORDER BY step) AS run
        FROM versions)
    GROUP BY version, run
)
SELECT unnest(version), opened.modified_at AS known_from, closed.modified_at AS known_to
FROM runs
JOIN rate_snapshots opened ON opened.step = first_step
LEFT JOIN rate_snapshots closed ON closed.step = last_step + 1
