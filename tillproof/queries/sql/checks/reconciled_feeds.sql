-- uses: feeds_in_booked_units
SELECT * FROM feeds_in_booked_units WHERE fuente <> 'ADQ'
