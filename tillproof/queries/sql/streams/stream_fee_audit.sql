-- uses: settlement_days as audited, current_rate_pairs as rate_pairs, selection_classes
SELECT * RENAME (selection AS settlement_day) FROM selection_classes
