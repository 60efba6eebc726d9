SELECT DISTINCT ON (id) * FROM settlements
ORDER BY settlement_date DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
