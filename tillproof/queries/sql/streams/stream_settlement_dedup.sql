SELECT DISTINCT * FROM settlements
