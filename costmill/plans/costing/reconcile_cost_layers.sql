-- uses: last_published_mart, variance_mart
SELECT *, count(*) FILTER (NOT matches) OVER () AS mismatching_months
FROM (
    SELECT target_month, count(*) FILTER (sign = 1) AS mart_rows, count(*) FILTER (sign = -1) AS view_rows,
           sum(sign * direct_material_cost)::DECIMAL(28, 2) AS material_diff,
           sum(sign * indirect_cost)::DECIMAL(28, 2) AS indirect_diff, sum(sign * total_cost)::DECIMAL(28, 2) AS total_diff,
           sum(sign * budget_cost)::DECIMAL(28, 2) AS budget_diff, sum(sign * production_qty_kg)::DECIMAL(28, 3) AS qty_diff,
           sum(sign * cost_budget_variance_amount)::DECIMAL(28, 2) AS variance_diff,
           mart_rows = view_rows AND material_diff = 0 AND indirect_diff = 0 AND total_diff = 0 AND budget_diff = 0
               AND qty_diff = 0 AND variance_diff = 0 AS matches
    FROM (SELECT *, 1 AS sign FROM variance_mart UNION ALL SELECT *, -1 FROM last_published_mart)
    GROUP BY target_month
)
