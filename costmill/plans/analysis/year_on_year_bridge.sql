-- uses: cost_view
WITH moved AS (
    SELECT (target_month + INTERVAL 12 MONTH)::DATE AS target_month, factory_code, product_code, total_cost AS earlier
    FROM cost_view
)
SELECT target_month, factory_code, coalesce(sum(earlier), 0)::DECIMAL(28, 2) AS prior_total_cost,
       count(*) FILTER (earlier IS NULL) AS new_products,
       coalesce(sum(v.total_cost) FILTER (earlier IS NULL), 0)::DECIMAL(28, 2) AS new_cost,
       count(*) FILTER (v.total_cost IS NULL) AS dropped_products,
       coalesce(sum(earlier) FILTER (v.total_cost IS NULL), 0)::DECIMAL(28, 2) AS dropped_cost,
       coalesce(sum(v.total_cost - earlier), 0)::DECIMAL(28, 2) AS continuing_change,
       coalesce(sum(v.total_cost), 0)::DECIMAL(28, 2) AS total_cost
FROM cost_view v FULL JOIN moved USING (target_month, factory_code, product_code)
WHERE target_month BETWEEN (SELECT min(target_month) FROM moved) AND (SELECT max(target_month) FROM cost_view)
GROUP BY ALL
