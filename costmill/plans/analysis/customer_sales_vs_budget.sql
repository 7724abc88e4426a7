-- uses: product_profit
WITH actual AS (
    SELECT target_month, customer_code, sum(sales_amount) AS sold, sum(total_cost) AS cost, sum(profit) AS gain
    FROM product_profit GROUP BY ALL
), planned AS (
    SELECT target_month, customer_code, sum(amount) AS target FROM budget_lines WHERE budget_kind = 'sales' GROUP BY ALL
)
SELECT target_month, customer_code, coalesce(customer_name, customer_code) AS customer_name,
       coalesce(sold, 0)::DECIMAL(28, 2) AS sales_amount, coalesce(cost, 0)::DECIMAL(28, 2) AS total_cost,
       coalesce(gain, 0)::DECIMAL(28, 2) AS profit, coalesce(target, 0)::DECIMAL(28, 2) AS sales_budget,
       sales_amount::DOUBLE / nullif(sales_budget, 0) AS attainment
FROM (SELECT * FROM actual FULL JOIN planned USING (target_month, customer_code))
LEFT JOIN customer_master USING (customer_code)
WHERE customer_code IS NOT NULL
