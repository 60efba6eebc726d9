-- uses: whole_history as audited, current_rate_pairs as rate_pairs, selection_discrepancies
SELECT * EXCLUDE (selection) FROM selection_discrepancies
