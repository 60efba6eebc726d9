-- uses: invalid_target_days
SELECT * FROM invalid_target_days
