-- uses: snapshot_periods as audited, snapshot_rate_pairs as rate_pairs, selection_classes
SELECT file_path, modified_at, c.* EXCLUDE (selection)
FROM selection_classes c JOIN rate_snapshots ON modified_at = selection
