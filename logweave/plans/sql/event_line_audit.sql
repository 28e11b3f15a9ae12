SELECT count(*) AS n_rows, count(DISTINCT line) AS n_distinct FROM event_lines
