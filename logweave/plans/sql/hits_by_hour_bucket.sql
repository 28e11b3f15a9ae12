WITH lines AS (SELECT DISTINCT log_file, line_no, line FROM access_lines)
SELECT CASE WHEN strpos(line, ':') = 0 THEN 'blank' ELSE split_part(line, ':', 2) END AS hour, count(*) AS hits
FROM lines GROUP BY 1 ORDER BY 1
