WITH lines AS (
    SELECT DISTINCT log_file, line_no, line FROM access_lines
),
rt AS (
    SELECT log_file, line_no,
           CASE WHEN m THEN g.host END AS host, CASE WHEN m THEN g.date END AS date,
           CASE WHEN m THEN g.request END AS request, CASE WHEN m THEN g.response_code END AS response_code,
           CASE WHEN m THEN g.response_size END AS response_size
    FROM (SELECT log_file, line_no,
                 coalesce(regexp_matches(line, '^(\S*) \S* \S* \[(\S*) .*] "\S* (/\S*) .*?" (\d*) (\d*) .*$'), false) AS m,
                 regexp_extract(line, '^(\S*) \S* \S* \[(\S*) .*] "\S* (/\S*) .*?" (\d*) (\d*) .*$',
                                ['host', 'date', 'request', 'response_code', 'response_size']) AS g
          FROM lines)
),
vd AS (
    SELECT DISTINCT host AS ip, CAST(try_strptime(date, '%d/%b/%Y:%H:%M:%S') AS DATE) AS day
    FROM rt WHERE host <> '' AND try_strptime(date, '%d/%b/%Y:%H:%M:%S') IS NOT NULL
)
SELECT * FROM rt
