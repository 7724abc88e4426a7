-- uses: pool_shares
SELECT target_month, factory_code, machine_code, product_code, weight::DECIMAL(28, 2) AS hours,
       pool::DECIMAL(28, 2) AS machine_budget, share::DECIMAL(28, 2) AS budget_cost
FROM pool_shares WHERE kind = 'budget'
