-- uses: last_published_mart, variance_mart
SELECT target_month, factory_code, product_code, if(o.total_cost IS NULL, 'inserted', 'updated') AS change,
       o.total_cost AS old_total_cost, n.total_cost AS new_total_cost,
       o.budget_cost AS old_budget_cost, n.budget_cost AS new_budget_cost,
       o.prior_year_total_cost AS old_prior_year_total_cost, n.prior_year_total_cost AS new_prior_year_total_cost,
       o.cost_budget_variance_rank AS old_rank, n.cost_budget_variance_rank AS new_rank
FROM variance_mart n LEFT JOIN last_published_mart o USING (target_month, factory_code, product_code)
WHERE change = 'inserted' OR old_total_cost != new_total_cost OR old_budget_cost != new_budget_cost
   OR old_prior_year_total_cost != new_prior_year_total_cost OR old_rank != new_rank
