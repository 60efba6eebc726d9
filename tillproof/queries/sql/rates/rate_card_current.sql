-- uses: prepared_snapshots
SELECT * EXCLUDE (modified_at) FROM prepared_snapshots
WHERE modified_at = (SELECT max(modified_at) FROM rate_snapshots)
