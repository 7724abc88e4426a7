-- uses: cost_view
SELECT row_number() OVER (ORDER BY target_month)::INT AS position, target_month,
       sum(v.total_cost)::DECIMAL(28, 2) AS total_cost, sum(v.production_qty_kg)::DECIMAL(28, 3) AS production_qty_kg,
       sum(v.total_cost)::DOUBLE / nullif(sum(v.production_qty_kg), 0) AS value
FROM cost_view v WHERE target_month BETWEEN '2025-10-01' AND '2026-09-01' AND customer_name = '納入先01株式会社'
GROUP BY target_month
