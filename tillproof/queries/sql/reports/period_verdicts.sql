-- Judges the step called "cells" for week 25.
WITH rules(token, expected_count, expected_week) AS (
    VALUES ('52', 52, 25), ('Semestre', 24, 25), ('12', 12, 25), ('Ult. 3', 3, 25),
           ('Ult. 4', 4, 25), ('Ult. 5', 5, 25), ('-1', 1, 24), ('-2', 1, 23), ('-3', 1, 22),
           ('YTD', 25, 25), ('Ult. año (n) v', 1, 25)
), measures AS (
    SELECT file_path, measure_name,
           coalesce(list(week_no ORDER BY row_no) FILTER (cell_value IS DISTINCT FROM 0), [])
               AS weeks
    FROM cells
    WHERE contains(measure_name, 'SUMA')
    GROUP BY ALL
)
SELECT file_path, measure_name, token, expected_count, len(weeks) AS actual_count,
       actual_count = expected_count AS count_ok, expected_week, weeks[expected_count]
           AS actual_week,
       if(actual_count < expected_count, NULL, coalesce(actual_week = expected_week, false))
           AS week_ok
FROM measures JOIN rules ON contains(measure_name, token)
