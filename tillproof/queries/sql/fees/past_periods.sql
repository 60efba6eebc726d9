-- uses: fee_repaired_settlements
WITH days AS (SELECT DISTINCT settlement_date::date AS day FROM settlements)
SELECT {'day': day, 'to_date': false} AS selection, s.*
FROM days JOIN fee_repaired_settlements s ON settlement_date::date = day
UNION ALL
SELECT {'day': day, 'to_date': true}, s.*
FROM days JOIN fee_repaired_settlements s
  ON settlement_date::date BETWEEN date_trunc('month', day) AND day
