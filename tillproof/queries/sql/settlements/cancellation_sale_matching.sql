-- uses: family_members
SELECT c.id, c.transaction_id, s.id AS sale_id,
       (c.transaction_date::date - s.transaction_date::date)::int AS days_after,
       (c.variable_fee_rate - s.variable_fee_rate)::decimal(12, 6) AS rate_difference
FROM family_members c
LEFT JOIN (SELECT * FROM family_members WHERE transaction_type ^@ 'VENTA') s
  ON s.transaction_id = c.transaction_id AND s.transaction_date <= c.transaction_date
WHERE c.transaction_type ^@ 'ANULACION'
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY s.transaction_date DESC, s.id) = 1
