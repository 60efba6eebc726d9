-- uses: booked_rows as booked, reconciled_feeds as originals, months_side_by_side
SELECT * FROM months_side_by_side WHERE diferencia_trx <> 0
