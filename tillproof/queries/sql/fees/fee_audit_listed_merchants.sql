-- uses: latest_periods_in_scope as audited, current_rate_pairs as rate_pairs, day_beside_month
SELECT * FROM day_beside_month
