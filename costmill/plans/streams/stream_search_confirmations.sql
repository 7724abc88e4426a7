WITH requests AS (
    SELECT request_id, min(ts) FILTER (stage = 'interpret') AS interpreted_at, list(ts) FILTER (stage = 'execute') AS executed
    FROM (SELECT DISTINCT * FROM search_log) WHERE stage IN ('interpret', 'execute') GROUP BY ALL
), paired AS (
    SELECT *, list_min([t FOR t IN executed IF t BETWEEN interpreted_at AND interpreted_at + INTERVAL 30 MINUTE]) AS confirmed_at
    FROM requests
)
SELECT request_id,
       CASE WHEN interpreted_at IS NULL THEN 'orphan' WHEN confirmed_at IS NOT NULL THEN 'confirmed'
            WHEN executed IS NOT NULL THEN 'outside_window' ELSE 'abandoned' END AS outcome,
       interpreted_at, confirmed_at, coalesce(len(executed), 0) AS executions
FROM paired
