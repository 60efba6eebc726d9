-- uses: rate_file_validation
SELECT file_path, (place - 1)::int AS record_no,
       nullif(fields[list_position(names, 'merchant_identifier')], '') AS merchant_identifier,
       nullif(fields[list_position(names, 'mcc_code')], '') AS mcc_code,
       nullif(fields[list_position(names, 'card_brand')], '') AS card_brand,
       nullif(fields[list_position(names, 'product_category')], '') AS product_category,
       nullif(fields[list_position(names, 'start_date')], '') AS start_date,
       nullif(fields[list_position(names, 'end_date')], '') AS end_date,
       nullif(fields[list_position(names, 'fee_card_present')], '') AS fee_card_present,
       nullif(fields[list_position(names, 'fee_card_not_present')], '') AS fee_card_not_present
FROM (SELECT file_path, records[1] AS names, unnest(records) AS fields,
             generate_subscripts(records, 1) AS place
      FROM parsed_csv JOIN rate_file_validation USING (file_path)
      WHERE status = 'ok')
WHERE place > 1 AND len(fields) <= len(names)
