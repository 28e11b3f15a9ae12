WITH lines AS (
    SELECT DISTINCT log_file, line_no, line FROM access_lines
),
matched AS (
    SELECT log_file, line_no, line,
           coalesce(regexp_matches(line, '(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([^ \]]+)\] "([^" ]+) (?:([^" ]+) )?([^" ]+)" ([0-9]+) ([0-9]+|-) "([^"]*)" "(.*)"[^"]*$'), false) AS ok,
           regexp_extract(line, '(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([^ \]]+)\] "([^" ]+) (?:([^" ]+) )?([^" ]+)" ([0-9]+) ([0-9]+|-) "([^"]*)" "(.*)"[^"]*$', ['ip','ident','usr','dd','mon','yyyy','hh','mi','ss','off','method','path','proto','status','bytes','referer','agent']) AS g
    FROM lines
),
typed AS (
    SELECT log_file, line_no, line, ok, g,
           CASE WHEN ok THEN try_strptime(g.dd || '/' || g.mon || '/' || g.yyyy || ':' || g.hh || ':' || g.mi || ':' || g.ss, '%d/%b/%Y:%H:%M:%S') END AS ts0,
           CASE WHEN ok THEN try_cast(g.status AS INTEGER) END AS status0,
           CASE WHEN ok AND g.bytes <> '-' THEN try_cast(g.bytes AS BIGINT) END AS bytes0
    FROM matched
),
log AS (
    SELECT log_file, line_no, line,
           coalesce(ok AND ts0 IS NOT NULL AND status0 IS NOT NULL AND (g.bytes = '-' OR bytes0 IS NOT NULL), false) AS is_valid,
           g, ts0, status0, bytes0
    FROM typed
),
parsed AS (
    SELECT log_file, line_no,
           CASE WHEN is_valid THEN g.ip END AS ip,
           CASE WHEN is_valid THEN g.ident END AS identity,
           CASE WHEN is_valid THEN g.usr END AS "user",
           CASE WHEN is_valid THEN CAST(ts0 AS TIMESTAMP) END AS ts,
           CASE WHEN is_valid THEN g.off END AS utc_offset,
           CASE WHEN is_valid THEN g.method END AS method,
           CASE WHEN is_valid AND g.path <> '' THEN g.path END AS path,
           CASE WHEN is_valid THEN status0 END AS status,
           CASE WHEN is_valid THEN bytes0 END AS bytes,
           CASE WHEN is_valid THEN g.referer END AS referer,
           CASE WHEN is_valid THEN g.agent END AS user_agent,
           is_valid, line
    FROM log
),
valid AS (
    SELECT * FROM parsed WHERE is_valid
)
SELECT log_file, line_no, ip, identity, "user", ts, utc_offset, method, path, status, bytes, referer, user_agent, is_valid, line FROM parsed
