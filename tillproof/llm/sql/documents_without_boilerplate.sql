WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM documents)
), sites AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), usage AS (
    SELECT source, bare, count(DISTINCT doc_id) AS pages FROM lines GROUP BY source, bare
), judged AS (
    SELECT l.*, l.bare <> '' AND pages >= 3 AND pages / site_pages > 0.02 AS is_boilerplate
    FROM lines l
    JOIN usage u ON u.source IS NOT DISTINCT FROM l.source AND u.bare = l.bare
    JOIN sites s ON s.source IS NOT DISTINCT FROM l.source
)
SELECT d.doc_id, d.source,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '')
       END AS text,
       count(line)::INTEGER AS n_lines,
       (count(line) FILTER (is_boilerplate))::INTEGER AS n_dropped
FROM documents d LEFT JOIN judged USING (doc_id)
GROUP BY d.doc_id, d.source
