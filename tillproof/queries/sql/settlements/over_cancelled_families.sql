-- uses: family_members
SELECT transaction_id,
       coalesce(sum(gross_amount) FILTER (transaction_type ^@ 'VENTA'), 0)::decimal(28, 2) AS sold,
       coalesce(sum(abs(gross_amount)) FILTER (transaction_type ^@ 'ANULACION'), 0)::decimal(28, 2)
           AS cancelled,
       count(*) FILTER (transaction_type ^@ 'ANULACION') AS cancellations,
       (cancelled - sold)::decimal(28, 2) AS excess
FROM family_members
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING cancellations > 0 AND excess > 0
