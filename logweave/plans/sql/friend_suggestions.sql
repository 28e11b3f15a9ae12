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
others AS (
    SELECT owner, friend FROM edges WHERE owner <> friend
),
candidates AS (
    SELECT a.owner, b.friend, count(*) AS mutual
    FROM others a JOIN others b ON a.friend = b.owner AND a.owner <> b.friend GROUP BY ALL
)
SELECT owner AS user_id, CAST(rank AS INTEGER) AS rank, friend AS friend_id, mutual FROM (
    SELECT *, row_number() OVER (PARTITION BY owner ORDER BY mutual DESC, friend) AS rank
    FROM candidates ANTI JOIN others USING (owner, friend)
) WHERE rank <= 10
