-- uses: rate_card_current, latest_rate_file_per_folder, rate_file_ingest
WITH proposals AS (
    SELECT file_path, record_no, merchant_identifier, mcc_code, card_brand, product_category,
           if(regexp_full_match(start_date, '\d{4}-\d\d-\d\d'), try_cast(start_date AS date), NULL) AS start_date,
           CASE WHEN end_date IN ('inf', 'infinity', 'Inf', 'Infinity') THEN DATE '2050-12-31'
                WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS date) END AS end_date,
           if(regexp_full_match(COLUMNS('^fee_.*'), '-?\d{1,3}(\.\d{1,6})?'),
              try_cast(COLUMNS('^fee_.*') AS decimal(9, 6)), NULL) AS "\0",
           merchant_identifier || '-' || mcc_code || '-' || card_brand || '-' || product_category AS join_key
    FROM rate_file_ingest SEMI JOIN latest_rate_file_per_folder USING (file_path)
), winners AS (
    SELECT * EXCLUDE (file_path, record_no) FROM proposals
    WHERE COLUMNS(*) IS NOT NULL AND start_date <= end_date
    QUALIFY row_number() OVER (PARTITION BY join_key ORDER BY file_path, record_no DESC) = 1
), met AS (
    SELECT c.*, w.start_date AS first_day, w.end_date AS last_day
    FROM rate_card_current c LEFT JOIN winners w
      ON w.join_key = c.join_key AND c.start_date <= c.end_date
     AND c.start_date <= w.end_date AND w.start_date <= c.end_date
)
SELECT *, 'proposed' AS origin FROM winners
UNION ALL SELECT * EXCLUDE (first_day, last_day), 'kept' FROM met WHERE first_day IS NULL
UNION ALL SELECT * EXCLUDE (first_day, last_day) REPLACE (first_day - 1 AS end_date), 'trimmed'
          FROM met WHERE met.start_date < first_day
UNION ALL SELECT * EXCLUDE (first_day, last_day) REPLACE (last_day + 1 AS start_date), 'trimmed'
          FROM met WHERE met.end_date > last_day
