-- uses: whole_history as audited, selection_groups
SELECT * EXCLUDE (selection) FROM selection_groups
