SELECT min(file_path) AS file_path, modified_at, row_number() OVER (ORDER BY modified_at) AS step
FROM rate_card
WHERE lower(file_path) LIKE '%.csv'
GROUP BY modified_at
