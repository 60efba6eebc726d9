-- Judges the pairs of fee group and rate in the step called "rate_pairs".
WITH based AS (
    SELECT *, CASE card_present_flag WHEN 'Si' THEN applied_var_fee = fee_card_present
                                     WHEN 'No' THEN applied_var_fee = fee_card_not_present
              END IS TRUE AS base_match
    FROM rate_pairs
)
SELECT * EXCLUDE (base_match),
       base_match OR (applied_var_fee = theoretical_fee_lookup) IS TRUE AS fee_comparison,
       (applied_var_fee - CASE
            WHEN theoretical_fee_lookup IS NOT NULL AND NOT base_match THEN theoretical_fee_lookup
            WHEN card_present_flag = 'Si' THEN fee_card_present
            ELSE fee_card_not_present END)::decimal(12, 6) AS fee_difference
FROM based
