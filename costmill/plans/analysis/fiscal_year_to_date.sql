-- uses: cost_view
SELECT target_month, factory_code, product_code, fiscal_year,
       (sum(total_cost) OVER so_far)::DECIMAL(28, 2) AS ytd_total_cost,
       (sum(budget_cost) OVER so_far)::DECIMAL(28, 2) AS ytd_budget_cost,
       (ytd_total_cost - ytd_budget_cost)::DECIMAL(28, 2) AS ytd_variance,
       ytd_variance::DOUBLE / nullif(ytd_budget_cost, 0) AS ytd_variance_rate
FROM (SELECT *, (year(target_month) - (month(target_month) < 4)::INT)::INT AS fiscal_year FROM cost_view)
WINDOW so_far AS (PARTITION BY factory_code, product_code, fiscal_year ORDER BY target_month)
