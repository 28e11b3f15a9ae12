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
users AS (
    SELECT user_id FROM lists UNION SELECT friend FROM edges
),
joined AS (
    SELECT owner AS a, friend AS b FROM edges WHERE owner <> friend UNION SELECT friend, owner FROM edges WHERE owner <> friend
),
friends AS (
    SELECT a AS user_id, count(*) AS friends FROM joined GROUP BY a
),
triangles AS (
    SELECT x.a, x.b, y.b AS c FROM joined x JOIN joined y ON x.b = y.a AND x.a < x.b AND y.a < y.b JOIN joined z ON z.a = x.a AND z.b = y.b
),
corners AS (
    SELECT user_id, count(*) AS triangles FROM (SELECT a AS user_id FROM triangles UNION ALL SELECT b FROM triangles UNION ALL SELECT c FROM triangles) GROUP BY user_id
)
SELECT user_id, coalesce(friends, 0) AS friends, coalesce(triangles, 0) AS triangles,
       CASE WHEN friends > 1 THEN coalesce(triangles, 0) / (friends * (friends - 1) / 2) END AS clustering
FROM users LEFT JOIN friends USING (user_id) LEFT JOIN corners USING (user_id)
