WITH parsed AS (
    SELECT graph_file, line_no, line,
           coalesce(regexp_matches(line, '^([0-9]+)\t\{((?:\(-?[0-9]+,-?[0-9]+\)(?: *, *\(-?[0-9]+,-?[0-9]+\))*)?)\}$'), false) AS ok
    FROM friend_lines
),
raw_lists AS (
    SELECT graph_file, line_no, try_cast(regexp_extract(line, '^([0-9]+)', 1) AS BIGINT) AS user_id,
           regexp_extract_all(line, '\((-?[0-9]+),(-?[0-9]+)\)', 1) AS ids,
           regexp_extract_all(line, '\((-?[0-9]+),(-?[0-9]+)\)', 2) AS masks
    FROM parsed WHERE ok
),
lists AS (
    SELECT * FROM raw_lists
    WHERE user_id IS NOT NULL
      AND list_bool_and(list_transform(ids, lambda x: try_cast(x AS BIGINT) IS NOT NULL)) IS NOT false
      AND list_bool_and(list_transform(masks, lambda x: try_cast(x AS BIGINT) IS NOT NULL)) IS NOT false
),
entries AS (
    SELECT user_id, CAST(unnest(ids) AS BIGINT) AS id, CAST(unnest(masks) AS BIGINT) AS mask FROM lists
),
edges AS (
    SELECT DISTINCT user_id AS owner, id AS friend FROM entries
),
degrees AS (
    SELECT o.user_id, count(DISTINCT e.friend) AS degree
    FROM (SELECT DISTINCT user_id FROM lists) o
    LEFT JOIN edges e ON e.owner = o.user_id AND e.friend <> o.user_id
    GROUP BY o.user_id
)
SELECT degree, count(*) AS owners FROM degrees GROUP BY degree
