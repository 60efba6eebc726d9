-- uses: settlement_upsert, fee_repaired_settlements, rate_card_current
WITH versions AS (
    SELECT r.* FROM fee_repaired_settlements r
    SEMI JOIN settlement_upsert u
      ON u.id = r.id
     AND (u.transaction_code, u.transaction_date, u.merchant_id, u.transaction_type, u.card_brand,
          u.issuer_name, u.product_category, u.gross_amount, u.variable_fee_rate)
         IS NOT DISTINCT FROM
         (r.transaction_code, r.transaction_date, r.merchant_id, r.transaction_type, r.card_brand,
          r.issuer_name, r.product_category, r.gross_amount, r.variable_fee_rate)
), compared AS (
    SELECT id, merchant_id, transaction_code, gross_amount, variable_fee_rate * 100 AS applied,
           (card_present_flag IN ('Si', 'No')) IS TRUE AS has_channel,
           if(card_present_flag = 'Si', fee_card_present, fee_card_not_present) AS contracted,
           (has_channel AND applied = contracted OR applied = theoretical_fee_lookup) IS TRUE AS is_right,
           applied - coalesce(theoretical_fee_lookup, contracted) AS difference
    FROM versions v JOIN rate_card_current c
      ON join_key = left(merchant_id, -2) || '-' || mcc_code_corrected || '-' || v.card_brand || '-' || category
     AND transaction_date::date BETWEEN start_date AND end_date
), judged AS (
    SELECT id, merchant_id, transaction_code, gross_amount,
           if(gross_amount IS NOT NULL AND count(DISTINCT difference) = 1
              AND bool_and(NOT is_right AND has_channel AND difference IS NOT NULL),
              min(difference), NULL)::decimal(12, 6) AS fee_difference
    FROM compared
    GROUP BY id, merchant_id, transaction_code, gross_amount
    HAVING NOT bool_and(is_right)
)
SELECT * EXCLUDE (fee_difference), if(fee_difference IS NULL, 'review', 'posted') AS status, fee_difference,
       round(fee_difference * gross_amount::decimal(20, 2) * 0.01, 2)::decimal(28, 2) AS net_correction,
       round(fee_difference * gross_amount::decimal(20, 2) * 0.0119, 2)::decimal(28, 2) AS taxed_correction
FROM judged
