-- uses: cost_view, production_kpis, product_profit
SELECT v.*,
       (v.total_cost - v.budget_cost)::DECIMAL(28, 2) AS cost_budget_variance_amount,
       cost_budget_variance_amount::DOUBLE / nullif(v.budget_cost, 0) AS cost_budget_variance_rate,
       CASE WHEN v.budget_cost = 0 THEN 'NO_BUDGET'
            WHEN cost_budget_variance_amount > 0 THEN 'OVER_BUDGET'
            ELSE 'WITHIN_BUDGET' END AS cost_budget_status,
       rank() OVER (PARTITION BY v.target_month, v.factory_code ORDER BY v.total_cost - v.budget_cost DESC)::INT
           AS cost_budget_variance_rank,
       coalesce(earlier.total_cost, 0)::DECIMAL(28, 2) AS prior_year_total_cost,
       (v.total_cost - prior_year_total_cost)::DECIMAL(28, 2) AS cost_yoy_amount,
       cost_yoy_amount::DOUBLE / nullif(prior_year_total_cost, 0) AS cost_yoy_rate,
       v.total_cost::DOUBLE / nullif(v.production_qty_kg, 0) AS cost_per_production_kg,
       defect_rate, productivity_vs_standard_rate, sales_amount, profit, customer_sales_budget
FROM cost_view v
LEFT JOIN production_kpis USING (target_month, factory_code, product_code)
JOIN product_profit USING (target_month, factory_code, product_code)
LEFT JOIN cost_view earlier
    ON earlier.factory_code = v.factory_code AND earlier.product_code = v.product_code
    AND earlier.target_month + INTERVAL 12 MONTH = v.target_month
