-- uses: pool_shares
SELECT target_month, factory_code, product_code, weight::DECIMAL(28, 2) AS hours,
       pool_weight::DECIMAL(28, 2) AS factory_hours, pool::DECIMAL(28, 2) AS pool, share::DECIMAL(28, 2) AS indirect_cost
FROM pool_shares WHERE kind = 'overhead'
