-- uses: target_pairs
SELECT id_comercio, strftime(day, '%Y-%m') AS periodo, count(*) AS checked,
       count(*) FILTER (NOT has_target) AS no_target,
       count(*) FILTER (has_target AND objetivo IS NULL) AS null_target,
       count(*) FILTER (objetivo < 0) AS negative_target,
       count(*) FILTER (objetivo >= 0 AND objetivo < 1) AS low_target,
       (no_target + null_target + negative_target + low_target) / checked AS invalid_share
FROM target_pairs
GROUP BY 1, 2
