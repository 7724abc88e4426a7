-- uses: logged_conditions
SELECT log_id, stage, place, len(list_distinct(json_keys(entry))) AS keys,
       if(json_type(entry, '$.dim') = 'VARCHAR', entry ->> '$.dim', NULL) AS dim,
       if(json_type(entry, '$.text') = 'VARCHAR', entry ->> '$.text', NULL) AS text,
       if(json_type(entry, '$.value') = 'VARCHAR', entry ->> '$.value', NULL) AS value
FROM (
    SELECT log_id, stage, unnest(c -> '$.filters[*]') AS entry, unnest(range(filter_count)) AS place
    FROM logged_conditions WHERE filter_count > 0
)
