WITH writes AS (
    SELECT DISTINCT row_key, family, version, value FROM cell_puts WHERE qualifier = 'val'
),
notes AS (
    SELECT DISTINCT row_key, family, version, value FROM cell_puts WHERE qualifier = 'note'
)
SELECT w.row_key, w.family, w.version, w.value, n.value AS note, n.version AS note_version
FROM writes w LEFT JOIN notes n ON n.row_key = w.row_key AND n.family = w.family AND n.version <= w.version
QUALIFY row_number() OVER (PARTITION BY w.row_key, w.family, w.version, w.value ORDER BY n.version DESC NULLS LAST, n.value DESC NULLS LAST) = 1
