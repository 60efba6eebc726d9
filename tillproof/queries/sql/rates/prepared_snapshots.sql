-- uses: rate_snapshots
SELECT modified_at, merchant_identifier, mcc_code, card_brand, product_category,
       CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND start_date > '0001'
            THEN try_cast(start_date AS date) END AS start_date,
       CASE WHEN end_date IN ('inf', 'infinity', 'Inf', 'Infinity') THEN DATE '2050-12-31'
            WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND end_date > '0001'
            THEN try_cast(end_date AS date) END AS end_date,
       if(regexp_full_match(fee_card_present, '-?[0-9]{1,3}(\.[0-9]{1,6})?'),
          try_cast(fee_card_present AS decimal(9, 6)), NULL) AS fee_card_present,
       if(regexp_full_match(fee_card_not_present, '-?[0-9]{1,3}(\.[0-9]{1,6})?'),
          try_cast(fee_card_not_present AS decimal(9, 6)), NULL) AS fee_card_not_present,
       merchant_identifier || '-' || mcc_code || '-' || card_brand || '-' || product_category
           AS join_key
FROM rate_card JOIN rate_snapshots USING (file_path, modified_at)
