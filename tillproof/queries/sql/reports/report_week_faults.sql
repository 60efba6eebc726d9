-- uses: report_period_verdicts
WITH expected AS (
    SELECT file_path, measure_name, token, isoyear(monday)::int AS year_no, week(monday)::int
        AS week_no
    FROM (SELECT *, DATE '2024-12-23' + 7 * (expected_week - unnest(range(expected_count)))::int
        AS monday
          FROM report_period_verdicts)
), populated AS (
    SELECT file_path, measure_name, token, year_no, week_no
    FROM weekly_report JOIN report_period_verdicts USING (file_path, measure_name)
    WHERE cell_value IS DISTINCT FROM 0 AND year_no IS NOT NULL AND week_no IS NOT NULL
)
SELECT *, 'missing' AS fault FROM (FROM expected EXCEPT FROM populated)
UNION ALL
SELECT *, 'extra' FROM (FROM populated EXCEPT FROM expected)
