WITH lines AS (SELECT DISTINCT log_file, line_no, line FROM access_lines),
p AS (SELECT string_split(line, '"') AS pieces FROM lines),
w AS (SELECT pieces, string_split(pieces[2], ' ')[2] AS page0 FROM p),
pairs AS (
    SELECT CASE WHEN len(pieces) >= 2 AND coalesce(starts_with(page0, '/id'), false) THEN split_part(pieces[1], ' ', 1) ELSE 'blank' END AS ip,
           CASE WHEN len(pieces) >= 2 AND coalesce(starts_with(page0, '/id'), false) THEN page0 ELSE 'blank' END AS page
    FROM w
),
top_ips AS (SELECT ip FROM pairs GROUP BY ip ORDER BY count(*) DESC, ip LIMIT 100)
SELECT page, count(*) AS hits FROM pairs WHERE ip IN (SELECT ip FROM top_ips) GROUP BY page ORDER BY hits DESC, page LIMIT 20
