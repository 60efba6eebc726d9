-- uses: invalid_target_days
SELECT * FROM invalid_target_days WHERE periodo BETWEEN '2025-06-01' AND '2025-06-20'
