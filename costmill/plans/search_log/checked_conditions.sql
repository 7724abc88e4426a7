-- uses: period_ranges
-- Each log record with its months and the catalog rules that it breaks.
SELECT l.*, canonical, start_month, end_month, provisional,
       NOT coalesce(metric IN ('total_cost', 'direct_material_cost', 'indirect_cost', 'budget_cost',
                               'cost_budget_variance', 'cost_budget_variance_rate', 'cost_per_kg'), false) AS bad_metric,
       start_month IS NULL AS bad_period,
       (c ->> '$.group_by') IS NOT NULL AND NOT coalesce(
           len(group_by) <= 2 AND list_unique(group_by) = len(group_by)
           AND list_has_all(['factory', 'product', 'customer', 'month'], group_by), false) AS bad_group_by,
       coalesce((c ->> '$.compare') NOT IN ('prev_year', 'prev_month'), false) AS bad_compare
FROM logged_conditions l
LEFT JOIN period_ranges ON token = coalesce(c ->> '$.period', 'last_month') AND today = ts::DATE
