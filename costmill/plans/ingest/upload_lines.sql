-- Every line of every file. fields is null if its quoting is broken.
WITH lines AS (
    SELECT file_id, feed, uploaded_at, unnest(lines) AS raw_line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines FROM upload_files)
)
SELECT *, if(
    regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",]*))+'),
    [trim(if(f LIKE ',"%', replace(f[3:-2], '""', '"'), f[2:]), ' ' || chr(12288))
     FOR f IN regexp_extract_all(',' || raw_line, ',("([^"]|"")*"|[^",]*)')],
    NULL) AS fields
FROM lines
