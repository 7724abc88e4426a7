-- uses: cost_view
WITH sums AS (
    SELECT target_month, coalesce(sum(total_cost), 0) AS cost, coalesce(sum(direct_material_cost), 0) AS material,
           coalesce(sum(indirect_cost), 0) AS indirect, coalesce(sum(budget_cost), 0) AS budget, sum(production_qty_kg) AS kg
    FROM (VALUES (DATE '2026-08-01'), (DATE '2026-09-01')) months(target_month)
    LEFT JOIN cost_view USING (target_month) GROUP BY ALL
), metrics AS (
    SELECT target_month,
           unnest(['total_cost', 'direct_material_cost', 'indirect_cost', 'budget_cost', 'cost_budget_variance',
                   'cost_budget_variance_rate', 'cost_per_kg']) AS metric,
           unnest([cost::DOUBLE, material, indirect, budget, cost - budget,
                   (cost - budget)::DOUBLE / nullif(budget, 0), cost::DOUBLE / nullif(kg, 0)]) AS value
    FROM sums
)
SELECT metric, later.value, earlier.value AS prev_value, later.value - earlier.value AS diff,
       diff / nullif(abs(prev_value), 0) AS rate, if(metric = 'budget_cost', NULL, diff > 0) AS worse
FROM metrics later JOIN metrics earlier USING (metric) WHERE later.target_month > earlier.target_month
