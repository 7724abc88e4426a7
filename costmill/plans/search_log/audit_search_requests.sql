-- uses: checked_conditions, logged_filters, dimension_values
WITH filters AS (
    SELECT log_id, bool_or(NOT well_formed) AS malformed, bool_or(well_formed AND code_count IS NULL) AS unknown
    FROM (
        SELECT *, coalesce(keys = 2 AND dim IN ('factory', 'product', 'customer') AND value IS NOT NULL, false) AS well_formed
        FROM logged_filters
    ) LEFT JOIN dimension_values USING (dim, value) GROUP BY ALL
), audited AS (
    SELECT *, if(c IS NULL, ['bad_json'], list_sort([v FOR v IN [
        if(list_has_all(['metric', 'period', 'filters', 'group_by', 'compare', 'order', 'limit'], json_keys(c)), NULL, 'unknown_key'),
        if(bad_metric, 'bad_metric', NULL), if(bad_period, 'bad_period', NULL),
        if(bad_group_by, 'bad_group_by', NULL), if(bad_compare, 'bad_compare', NULL),
        if(malformed OR filter_count IS NULL AND (c ->> '$.filters') IS NOT NULL, 'bad_filter', NULL),
        if(unknown, 'unknown_value', NULL),
        if((c ->> '$.order') IS NULL
           OR list_sort(json_keys(c, '$.order')) = ['by', 'dir'] AND (c ->> '$.order.dir') IN ('asc', 'desc')
              AND ((c ->> '$.order.by') = 'value' OR (c ->> '$.order.by') IN ('diff', 'rate') AND (c ->> '$.compare') IS NOT NULL),
           NULL, 'bad_order'),
        if((c ->> '$.limit') IS NULL
           OR json_type(c, '$.limit') != 'VARCHAR' AND list_contains(range(1, 51)::DOUBLE[], TRY_CAST(c ->> '$.limit' AS DOUBLE)),
           NULL, 'bad_limit')
    ] IF v IS NOT NULL])) AS violations
    FROM checked_conditions LEFT JOIN filters USING (log_id) WHERE stage = 'execute'
)
SELECT log_id, len(violations) = 0 AS valid, violations,
       CASE WHEN NOT valid THEN NULL WHEN (c ->> '$.limit') IS NOT NULL THEN 'ranking'
            WHEN list_contains(group_by, 'month') THEN 'trend' WHEN len(group_by) > 0 THEN 'breakdown'
            WHEN compare IS NOT NULL THEN 'compare' ELSE 'aggregate' END AS shape
FROM audited
