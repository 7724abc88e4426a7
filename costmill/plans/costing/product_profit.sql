-- uses: cost_view
SELECT target_month, factory_code, product_code, customer_code, total_cost,
       coalesce(sold, 0)::DECIMAL(28, 2) AS sales_amount,
       (coalesce(sold, 0) - total_cost)::DECIMAL(28, 2) AS profit,
       coalesce(planned, 0)::DECIMAL(28, 2) AS customer_sales_budget
FROM cost_view
LEFT JOIN (SELECT target_month, factory_code, product_code, sum(amount) AS sold FROM product_sales GROUP BY ALL)
    USING (target_month, factory_code, product_code)
LEFT JOIN (SELECT target_month, customer_code, sum(amount) AS planned FROM budget_lines WHERE budget_kind = 'sales' GROUP BY ALL)
    USING (target_month, customer_code)
