-- uses: checked_conditions, resolve_names, settle_ambiguous_terms
WITH names AS (
    SELECT log_id, bool_or(method IS NULL) AS not_a_mention,
           list(DISTINCT dim || '=' || name) FILTER (name IS NOT NULL) AS known,
           list(DISTINCT dim || '=' || text) FILTER (name IS NULL) AS unknown
    FROM logged_filters LEFT JOIN resolve_names USING (dim, text) GROUP BY ALL
), assessed AS (
    SELECT *, CASE WHEN c IS NULL THEN 'invalid' WHEN type = 'unsupported' THEN 'unsupported'
                   WHEN bad_metric OR bad_period OR bad_group_by OR bad_compare OR not_a_mention
                        OR filter_count IS NULL AND (c ->> '$.filters') IS NOT NULL THEN 'invalid'
                   WHEN unknown IS NOT NULL THEN 'needs_choice' ELSE 'ok' END AS status
    FROM checked_conditions
    LEFT JOIN names USING (log_id)
    LEFT JOIN (SELECT log_id, list(term) AS defaults FROM settle_ambiguous_terms WHERE default_used GROUP BY ALL) USING (log_id)
    WHERE stage = 'interpret' AND latest
)
SELECT request_id, status, metric, start_month, end_month, list_sort(coalesce(known, [])) AS filters,
       list_sort(coalesce(unknown, [])) AS unresolved, coalesce(group_by, []) AS group_by, compare,
       list_sort(coalesce(defaults, [])) AS default_used
FROM assessed WHERE status IN ('ok', 'needs_choice')
UNION ALL BY NAME SELECT request_id, status FROM assessed WHERE status IN ('invalid', 'unsupported')
