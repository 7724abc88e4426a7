-- uses: pool_shares
SELECT target_month, factory_code, product_code, lot_count, coalesce(cost, 0)::DECIMAL(28, 2) AS direct_material_cost
FROM (SELECT target_month, factory_code, product_code, count(DISTINCT lot_id) AS lot_count FROM production_runs GROUP BY ALL)
LEFT JOIN (
    SELECT target_month, factory_code, product_code, sum(share) AS cost FROM pool_shares WHERE kind = 'material' GROUP BY ALL
) USING (target_month, factory_code, product_code)
