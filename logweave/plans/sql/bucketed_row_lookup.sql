WITH top_version AS (
    SELECT row_key, family, qualifier, max(version) AS version FROM cell_puts GROUP BY ALL
),
cur AS (
    SELECT p.row_key, p.family, p.qualifier, max(p.value) AS value, p.version
    FROM cell_puts p JOIN top_version t
      ON p.row_key = t.row_key AND p.family = t.family AND p.qualifier = t.qualifier AND p.version = t.version
    GROUP BY p.row_key, p.family, p.qualifier, p.version
)
SELECT k.request_id, k.row_key, c.family, c.qualifier, c.value, c.version
FROM lookup_keys k JOIN cur c ON c.row_key = k.row_key
WHERE k.row_key IS NOT NULL AND k.row_key <> ''
