-- uses: cost_view
WITH usual AS (
    SELECT target_month, factory_code, product_code,
           (total_cost * 1000)::DOUBLE / (production_qty_kg * 1000)::DOUBLE AS cost_per_kg,
           median(cost_per_kg) OVER (PARTITION BY product_code) AS median_cost_per_kg
    FROM cost_view WHERE production_qty_kg > 0
    QUALIFY count(*) OVER (PARTITION BY product_code) >= 12
)
SELECT *, median(abs(cost_per_kg - median_cost_per_kg)) OVER (PARTITION BY product_code) AS spread,
       (cost_per_kg - median_cost_per_kg) / nullif(spread, 0) AS score
FROM usual QUALIFY abs(score) > 6
