SELECT target_month, factory_code, product_code, runs, hours, production_qty_kg, defect_kg,
       defect_kg::DOUBLE / nullif(production_qty_kg, 0) AS defect_rate,
       production_qty_kg / nullif(hours::DOUBLE * standard_kg_per_hour, 0) AS productivity_vs_standard_rate
FROM (
    SELECT target_month, factory_code, product_code, count(*) AS runs,
           coalesce(sum(hours), 0)::DECIMAL(28, 2) AS hours,
           coalesce(sum(qty_kg), 0)::DECIMAL(28, 3) AS production_qty_kg,
           coalesce(sum(defect_kg), 0)::DECIMAL(28, 3) AS defect_kg
    FROM production_runs GROUP BY ALL
) LEFT JOIN product_master USING (product_code)
