-- uses: cost_consolidation_job as booked, feeds_in_booked_units as originals, months_side_by_side
SELECT * FROM months_side_by_side
