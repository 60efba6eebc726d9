-- uses: booked_rows as booked, reconciled_feeds as originals, months_side_by_side
SELECT *, diferencia_trx <> 0 AS mismatch FROM months_side_by_side
