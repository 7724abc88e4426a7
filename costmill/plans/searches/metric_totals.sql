-- uses: cost_view
SELECT sum(v.total_cost)::DECIMAL(28, 2) AS total_cost, sum(direct_material_cost)::DECIMAL(28, 2) AS direct_material_cost,
       sum(indirect_cost)::DECIMAL(28, 2) AS indirect_cost, sum(v.budget_cost)::DECIMAL(28, 2) AS budget_cost,
       (sum(v.total_cost) - sum(v.budget_cost))::DECIMAL(28, 2) AS cost_budget_variance,
       cost_budget_variance::DOUBLE / nullif(sum(v.budget_cost), 0) AS cost_budget_variance_rate,
       sum(v.total_cost)::DOUBLE / nullif(sum(production_qty_kg), 0) AS cost_per_kg
FROM cost_view v WHERE target_month BETWEEN '2026-04-01' AND '2026-09-01'
