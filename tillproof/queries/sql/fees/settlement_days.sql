-- uses: fee_repaired_settlements
SELECT settlement_date::date AS selection, * FROM fee_repaired_settlements
WHERE settlement_date IS NOT NULL
