-- uses: report_period_verdicts
SELECT file_path, sum(made)::bigint AS checks, sum(failed)::bigint AS failed_checks,
       count(*) FILTER (made = 0) AS unchecked_measures,
       count(*) FILTER (made > 1) AS ambiguous_measures, checks > 0 AND failed_checks = 0 AS all_ok
FROM (SELECT file_path, measure_name, count(token) AS made,
             made - count(*) FILTER (count_ok AND week_ok) AS failed
      FROM (SELECT DISTINCT file_path, measure_name FROM weekly_report)
      LEFT JOIN report_period_verdicts USING (file_path, measure_name)
      GROUP BY 1, 2)
GROUP BY file_path
