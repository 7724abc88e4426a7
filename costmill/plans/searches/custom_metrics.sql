-- uses: cost_view
WITH sides AS (
    SELECT year(target_month) AS year, factory_name,
           unnest(['material_share', 'overhead_per_kg', 'budget_after_material']) AS metric,
           unnest([sum(direct_material_cost)::DOUBLE / nullif(sum(total_cost), 0),
                   sum(indirect_cost)::DOUBLE / nullif(sum(production_qty_kg), 0),
                   sum(budget_cost) - sum(direct_material_cost)]) AS figure
    FROM cost_view WHERE year(target_month) IN (2025, 2026) AND month(target_month) BETWEEN 4 AND 9 GROUP BY 1, 2
)
SELECT metric, factory_name,
       coalesce(max(figure) FILTER (year = 2026), if(metric = 'budget_after_material', 0, NULL)) AS value,
       coalesce(max(figure) FILTER (year = 2025), if(metric = 'budget_after_material', 0, NULL)) AS prev_value,
       value - prev_value AS diff
FROM sides GROUP BY metric, factory_name
