-- uses: fee_repaired_settlements
WITH latest AS (SELECT max(settlement_date)::date AS day FROM settlements)
SELECT 'diario' AS selection, * FROM fee_repaired_settlements
WHERE settlement_date::date = (SELECT day FROM latest)
UNION ALL
SELECT 'MTD', * FROM fee_repaired_settlements
WHERE settlement_date >= (SELECT date_trunc('month', day) FROM latest)
