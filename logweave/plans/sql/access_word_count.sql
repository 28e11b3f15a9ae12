WITH lines AS (SELECT DISTINCT log_file, line_no, line FROM access_lines)
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\x0b\x0c]+')) AS word FROM lines) GROUP BY word
