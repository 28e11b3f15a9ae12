WITH ev AS (
    SELECT event_file, line_no, regexp_replace(line, '\t+$', '') AS body FROM event_lines
),
fields AS (
    SELECT event_file, line_no, CASE WHEN body <> '' THEN string_split(body, chr(9)) END AS f FROM ev
),
events AS (
    SELECT event_file, line_no, f[1] AS user_id,
           CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN try_cast(f[2] AS BIGINT) END AS epoch_s,
           f[3] AS url
    FROM fields
)
SELECT url, count(*) AS hits FROM events WHERE url IS NOT NULL GROUP BY url
