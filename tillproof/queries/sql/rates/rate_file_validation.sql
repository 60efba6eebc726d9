-- Reads parsed_csv: each CSV of landing_files as a list of records, or null if it is not UTF-8.
WITH checked AS (
    SELECT *, list_filter(
               ['card_brand', 'end_date', 'fee_card_not_present', 'fee_card_present', 'mcc_code',
                'merchant_identifier', 'product_category', 'start_date'],
               lambda name: NOT list_contains(records[1], name)) AS absent
    FROM parsed_csv
)
SELECT file_path,
       CASE WHEN records IS NULL THEN 'bad_encoding' WHEN len(records) = 0 THEN 'empty'
            WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       if(status = 'missing_columns', array_to_string(absent, ','), NULL) AS missing_columns
FROM checked
