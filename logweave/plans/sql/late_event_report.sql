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
SELECT arrival_day, event_day, count(*) AS events FROM (
    SELECT CAST(try_strptime(regexp_extract(event_file, '(?:^|/)([0-9]{8})/', 1), '%Y%m%d') AS DATE) AS arrival_day,
           DATE '1970-01-01' + CAST((epoch_s - (((epoch_s % 86400) + 86400) % 86400)) // 86400 AS INTEGER) AS event_day
    FROM events WHERE epoch_s >= -62135596800 AND epoch_s < 253402300800
) WHERE arrival_day > event_day GROUP BY 1, 2
