-- uses: resolve_names
WITH pairs AS (
    SELECT i.*, e.log_id AS executed_id, e.metric AS executed_metric, e.filter_count AS executed_filters
    FROM logged_conditions i
    LEFT JOIN logged_conditions e ON e.request_id = i.request_id AND e.stage = 'execute' AND e.latest
    WHERE i.stage = 'interpret' AND i.latest
), found AS (
    SELECT log_id, 'unsupported' AS kind, coalesce(reason, '') AS subject, coalesce(normalized, '') AS asked, '' AS chosen
    FROM pairs LEFT JOIN normal_forms ON raw = question WHERE type = 'unsupported'
    UNION ALL
    SELECT log_id, 'switched_metric', 'metric', metric, executed_metric FROM pairs WHERE metric != executed_metric
    UNION ALL
    SELECT p.log_id, 'chosen_value', typed.dim, normalized, picked.value
    FROM pairs p
    JOIN logged_filters typed ON typed.log_id = p.log_id
    JOIN logged_filters picked ON picked.log_id = executed_id AND picked.place = typed.place AND picked.dim = typed.dim
    JOIN resolve_names r ON r.dim = typed.dim AND r.text = typed.text
    JOIN normal_forms ON raw = typed.text
    WHERE filter_count = executed_filters AND name IS NULL AND picked.value IS NOT NULL
)
SELECT found.*, request_id, ts, question FROM found JOIN pairs USING (log_id)
