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
),
ranged AS (
    SELECT user_id, url, epoch_s + 0 AS s FROM events
    WHERE epoch_s IS NOT NULL AND url IS NOT NULL AND epoch_s >= -62135596800 AND epoch_s < 253402300800
),
de AS (
    SELECT user_id, url, DATE '1970-01-01' + CAST((s - (((s % 86400) + 86400) % 86400)) // 86400 AS INTEGER) AS day,
           regexp_replace(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[!$-.0-;=A-\[\]_a-z~]*@)?([A-Za-z0-9.\-]+)(?::[0-9]*)?(?:[/?#][!#-;=?-\[\]_a-z~]*)?$', 1), ''), '^www\.', '') AS domain
    FROM ranged
),
counted AS (
    SELECT * FROM de WHERE day IS NOT NULL AND domain IS NOT NULL
),
daily AS (
    SELECT day, domain, count(*) AS hits FROM counted GROUP BY day, domain
)
SELECT day, domain, hits FROM daily
