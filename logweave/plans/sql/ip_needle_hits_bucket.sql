WITH lines AS (SELECT DISTINCT log_file, line_no, line FROM access_lines)
SELECT ip, CAST(sum(CASE WHEN contains(ip, '7') THEN 1 ELSE 0 END) AS BIGINT) AS hits
FROM (SELECT split_part(line, ' ', 1) AS ip FROM lines) GROUP BY ip ORDER BY hits DESC, ip LIMIT 10
