SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\x0b\x0c]+')) AS word FROM event_lines) GROUP BY word
