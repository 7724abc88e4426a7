-- uses: pool_shares
WITH parts AS (
    SELECT target_month, factory_code, product_code, kind, share FROM pool_shares
    UNION ALL BY NAME SELECT target_month, factory_code, product_code, qty_kg FROM production_runs
    UNION ALL BY NAME SELECT target_month, factory_code, product_code FROM product_sales
), sums AS (
    SELECT target_month, factory_code, product_code,
           sum(if(kind = 'material', share, 0))::DECIMAL(28, 2) AS direct_material_cost,
           sum(if(kind = 'overhead', share, 0))::DECIMAL(28, 2) AS indirect_cost,
           sum(if(kind != 'budget', share, 0))::DECIMAL(28, 2) AS total_cost,
           sum(if(kind = 'budget', share, 0))::DECIMAL(28, 2) AS budget_cost,
           coalesce(sum(qty_kg), 0)::DECIMAL(28, 3) AS production_qty_kg
    FROM parts GROUP BY ALL
)
SELECT target_month, factory_code, coalesce(factory_name, factory_code) AS factory_name,
       product_code, coalesce(product_name, product_code) AS product_name,
       customer_code, coalesce(customer_name, customer_code) AS customer_name,
       direct_material_cost, indirect_cost, total_cost, budget_cost, production_qty_kg
FROM sums
LEFT JOIN factory_master USING (factory_code)
LEFT JOIN product_master USING (product_code)
LEFT JOIN customer_master USING (customer_code)
