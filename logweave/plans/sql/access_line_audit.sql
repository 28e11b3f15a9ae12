SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM access_lines)) AS n_distinct FROM access_lines
