WITH files AS (
    SELECT *, split_part(file_path, '/', 2) AS folder, lower(file_path) LIKE '%.csv' AS is_csv
    FROM landing_files
    WHERE regexp_matches(file_path, '^propuestas/[^/]+/')
)
SELECT folder, count(*) FILTER (is_csv) OVER (PARTITION BY folder) AS candidates,
       if(is_csv, file_path, NULL) AS file_path, if(is_csv, modified_at, NULL) AS modified_at,
       if(is_csv, octet_length(content), NULL) AS size_bytes
FROM files f
QUALIFY row_number() OVER (
    PARTITION BY folder ORDER BY is_csv DESC, f.modified_at DESC, f.file_path) = 1
