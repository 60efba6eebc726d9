-- uses: fee_repaired_settlements
-- The audit steps work on numbered selections of settlements. This one holds them all.
SELECT 0 AS selection, * FROM fee_repaired_settlements
