-- uses: cost_view
WITH paired AS (
    SELECT v.target_month, v.factory_code, v.product_code,
           (v.direct_material_cost - e.direct_material_cost)::DECIMAL(28, 2) AS material_change,
           (v.production_qty_kg - e.production_qty_kg)::DECIMAL(28, 3) AS qty_change_kg,
           (qty_change_kg * 1000)::HUGEINT * (e.direct_material_cost * 100)::HUGEINT AS above,
           (e.production_qty_kg * 1000)::HUGEINT AS below
    FROM cost_view v
    JOIN cost_view e ON e.factory_code = v.factory_code AND e.product_code = v.product_code
        AND e.target_month + INTERVAL 12 MONTH = v.target_month
    WHERE v.production_qty_kg > 0 AND e.production_qty_kg > 0
)
SELECT * EXCLUDE (above, below),
       ((sign(above) * ((2 * abs(above) + below) // (2 * below)))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS volume_effect,
       (material_change - volume_effect)::DECIMAL(28, 2) AS unit_cost_effect
FROM paired
