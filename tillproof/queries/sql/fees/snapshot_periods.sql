-- uses: fee_repaired_settlements, rate_snapshots
SELECT modified_at AS selection, s.*
FROM fee_repaired_settlements s ASOF JOIN rate_snapshots ON settlement_date >= modified_at
