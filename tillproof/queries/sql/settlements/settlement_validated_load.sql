SELECT settlement_date::date AS settlement_day,
       CASE WHEN transaction_code IS NULL OR settlement_date IS NULL OR transaction_date IS NULL
              OR merchant_id IS NULL OR s.gross_amount IS NULL OR variable_fee_rate IS NULL
            THEN 'missing_field'
            WHEN NOT regexp_full_match(merchant_id, '[0-9]+-[0-9K]') THEN 'bad_merchant_id'
            WHEN settlement_date::date < transaction_date::date THEN 'settled_early'
            ELSE 'accepted' END AS outcome,
       count(*) AS row_count, coalesce(sum(s.gross_amount), 0)::decimal(28, 2) AS gross_amount
FROM settlements s
GROUP BY ALL
