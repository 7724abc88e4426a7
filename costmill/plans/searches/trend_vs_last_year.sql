-- uses: cost_view
WITH later AS (
    SELECT target_month, product_name, sum(direct_material_cost) AS cost FROM cost_view GROUP BY ALL
), earlier AS (
    SELECT (target_month + INTERVAL 12 MONTH)::DATE AS target_month, product_name, cost FROM later
)
SELECT target_month, product_name,
       CASE WHEN earlier.cost IS NULL THEN 'current_only' WHEN later.cost IS NULL THEN 'previous_only' ELSE 'both' END AS presence,
       coalesce(later.cost, 0)::DECIMAL(28, 2) AS value, coalesce(earlier.cost, 0)::DECIMAL(28, 2) AS prev_value,
       (value - prev_value)::DECIMAL(28, 2) AS diff, diff::DOUBLE / nullif(abs(prev_value), 0) AS rate
FROM later FULL JOIN earlier USING (target_month, product_name)
WHERE target_month BETWEEN '2025-10-01' AND '2026-09-01'
