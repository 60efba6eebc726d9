-- uses: fee_applied_groups, latest_rate_file_per_folder, rate_file_ingest
WITH proposals AS (
    SELECT merchant_identifier || '-' || mcc_code || '-' || card_brand || '-' || product_category
               AS join_key,
           fee_card_present, fee_card_not_present
    FROM rate_file_ingest SEMI JOIN latest_rate_file_per_folder USING (file_path)
    QUALIFY row_number() OVER (PARTITION BY join_key ORDER BY file_path, record_no DESC) = 1
), matched AS (
    SELECT *, if(card_present_flag = 'Si', fee_card_present, fee_card_not_present) AS written,
           if(regexp_full_match(written, '-?[0-9]{1,3}(\.[0-9]{1,6})?'),
              try_cast(written AS decimal(9, 6)), NULL) AS proposed
    FROM fee_applied_groups JOIN proposals USING (join_key)
)
SELECT merchant_id, sum(m.sales_volume)::decimal(28, 2) AS sales_volume,
       sum(m.sales_volume * applied_var_fee * 0.01) AS charged_fee,
       sum(m.sales_volume * proposed * 0.01) AS proposed_fee,
       proposed_fee - charged_fee AS fee_change
FROM matched m
WHERE proposed IS NOT NULL AND applied_var_fee IS NOT NULL AND m.sales_volume IS NOT NULL
GROUP BY merchant_id
