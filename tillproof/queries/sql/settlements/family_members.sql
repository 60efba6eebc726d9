-- uses: settlement_upsert
SELECT *, (SELECT min(transaction_id) FROM transaction_facts f
           WHERE f.transaction_code = s.transaction_code) AS transaction_id
FROM settlement_upsert s
