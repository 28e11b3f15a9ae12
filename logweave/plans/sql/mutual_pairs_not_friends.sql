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
pair_counts AS (
    SELECT a.friend AS id_hi, b.friend AS id_lo, count(*) AS mutual
    FROM edges a JOIN edges b ON a.owner = b.owner AND a.friend > b.friend
    GROUP BY 1, 2
),
friends AS (
    SELECT DISTINCT greatest(owner, friend) AS id_hi, least(owner, friend) AS id_lo FROM edges WHERE owner <> friend
)
SELECT p.id_hi, p.id_lo, p.mutual FROM pair_counts p
WHERE p.mutual >= 2 AND NOT EXISTS (SELECT 1 FROM friends f WHERE f.id_hi = p.id_hi AND f.id_lo = p.id_lo)
