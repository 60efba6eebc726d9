-- uses: fee_rate_comparison
WITH described AS (
    SELECT fee_comparison,
           ['merchant_id', 'mcc_code_corrected', 'card_brand', 'category', 'card_present_flag',
            'transaction_type'] AS attribute,
           [merchant_id, mcc_code_corrected, card_brand, category, card_present_flag,
            transaction_type] AS val,
           count(*) OVER () AS all_compared,
           count(*) FILTER (NOT fee_comparison) OVER () AS all_mismatched
    FROM fee_rate_comparison
)
SELECT attribute[i] AS attribute_1, val[i] AS value_1, attribute[j] AS attribute_2, val[j]
    AS value_2,
       count(*) AS compared, count(*) FILTER (NOT fee_comparison) AS mismatched,
       (mismatched / compared) / (all_mismatched / all_compared) AS lift
FROM described, range(1, 7) a(i), range(1, 7) b(j)
WHERE i < j AND val[i] IS NOT NULL AND val[j] IS NOT NULL
GROUP BY 1, 2, 3, 4, all_compared, all_mismatched
HAVING mismatched >= 10 AND mismatched * all_compared >= 2 * compared * all_mismatched
