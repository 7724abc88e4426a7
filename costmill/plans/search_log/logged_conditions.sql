-- Each log record once. c is its condition if that is a JSON object.
SELECT *,
       if(json_type(c, '$.type') = 'VARCHAR', c ->> '$.type', NULL) AS type,
       if(json_type(c, '$.reason') = 'VARCHAR', c ->> '$.reason', NULL) AS reason,
       if(json_type(c, '$.metric') = 'VARCHAR', c ->> '$.metric', NULL) AS metric,
       if(json_type(c, '$.period') = 'VARCHAR', c ->> '$.period', NULL) AS period,
       if(json_type(c, '$.compare') = 'VARCHAR', c ->> '$.compare', NULL) AS compare,
       if(json_type(c, '$.group_by') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(c, '$.group_by[*]')),
          c ->> '$.group_by[*]', NULL) AS group_by,
       if(json_type(c, '$.filters') = 'ARRAY', json_array_length(c, '$.filters'), NULL)::INT AS filter_count,
       row_number() OVER (PARTITION BY request_id, stage ORDER BY ts DESC, log_id DESC) = 1 AS latest
FROM (
    SELECT DISTINCT *, if(json_type(TRY_CAST(condition_json AS JSON)) = 'OBJECT', TRY_CAST(condition_json AS JSON), NULL) AS c
    FROM search_log
)
