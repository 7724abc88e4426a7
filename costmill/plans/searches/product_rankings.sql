-- uses: cost_view
WITH products AS (
    SELECT product_name, sum(if(year(target_month) = 2026, total_cost - budget_cost, 0))::DECIMAL(28, 2) AS value,
           sum(if(year(target_month) = 2025, total_cost - budget_cost, 0))::DECIMAL(28, 2) AS prev_value,
           (value - prev_value)::DECIMAL(28, 2) AS diff, (diff * 100)::DOUBLE / nullif(abs(prev_value * 100), 0) AS rate
    FROM cost_view WHERE year(target_month) IN (2025, 2026) AND month(target_month) BETWEEN 4 AND 9 GROUP BY product_name
)
SELECT order_by,
       row_number() OVER (
           PARTITION BY order_by
           ORDER BY CASE order_by WHEN 'value' THEN value WHEN 'diff' THEN diff ELSE rate END DESC NULLS LAST, product_name
       )::INT AS position,
       * EXCLUDE (order_by)
FROM (SELECT *, unnest(['value', 'diff', 'rate']) AS order_by FROM products) QUALIFY position <= 50
