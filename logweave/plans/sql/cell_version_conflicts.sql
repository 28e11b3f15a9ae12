WITH top_version AS (
    SELECT row_key, family, qualifier, max(version) AS version FROM cell_puts GROUP BY ALL
)
SELECT p.row_key, p.family, p.qualifier, p.version, count(DISTINCT p.value) AS n_values
FROM cell_puts p JOIN top_version t
  ON p.row_key = t.row_key AND p.family = t.family AND p.qualifier = t.qualifier AND p.version = t.version
GROUP BY p.row_key, p.family, p.qualifier, p.version HAVING count(DISTINCT p.value) >= 2
