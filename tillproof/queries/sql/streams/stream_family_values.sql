SELECT transaction_id,
       coalesce(max(mcc_code) FILTER (mcc_code <> '0'), '0') AS mcc_code_fix,
       coalesce(max(transaction_origin) FILTER (transaction_origin <> '-'), '-') AS origin_fix,
       max(fee_percentage) AS theoretical_fee_max
FROM transaction_facts
WHERE transaction_id IS NOT NULL
GROUP BY ALL
