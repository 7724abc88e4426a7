-- uses: imported_history, import_product_master
WITH production_runs AS (SELECT month AS target_month, * FROM imported_history WHERE feed = 'production'),
cost_postings AS (SELECT month AS posting_month, * FROM imported_history WHERE feed = 'cost'),
product_sales AS (SELECT month AS target_month, * FROM imported_history WHERE feed = 'sales'),
budget_lines AS (
    SELECT month AS target_month, 'cost' AS budget_kind, NULL::VARCHAR AS customer_code, *
    FROM imported_history WHERE feed = 'budget'
),
product_master AS (SELECT * FROM import_product_master)
SELECT target_month, factory_code, count(*) AS product_count, sum(total_cost)::DECIMAL(28, 2) AS total_cost,
       sum(budget_cost)::DECIMAL(28, 2) AS budget_cost, sum(m.cost_budget_variance_amount)::DECIMAL(28, 2) AS variance_amount,
       count(message) AS alert_count,
       first(product_code ORDER BY m.cost_budget_variance_rank, product_code) AS worst_product_code,
       first(m.product_name ORDER BY m.cost_budget_variance_rank, product_code) AS worst_product_name
FROM (${variance_mart}) m LEFT JOIN (${threshold_alerts}) USING (target_month, factory_code, product_code)
GROUP BY target_month, factory_code
