-- The records of a table of delivered files; fields is null where the quoting is broken.
WITH lines AS (
    SELECT file_name, landed_at,
           unnest(regexp_split_to_array(file_text || chr(10), '\r?\n')[2:]) AS record
    FROM $arg
)
SELECT file_name, landed_at,
       CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]+("[^",]*"[^",]*)*|),)*') THEN
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
       END AS fields
FROM lines
WHERE record <> ''
