-- uses: variance_mart
SELECT m.*,
       (sum(cost_budget_variance_amount) OVER factory)::DECIMAL(28, 2) AS factory_variance_amount,
       factory_variance_amount::DOUBLE / nullif(sum(budget_cost) OVER factory, 0) AS factory_variance_rate,
       nullif(array_to_string([word[1] || '.' FOR word IN regexp_extract_all(sales_staff_name, '[^\pZ\t-\r\x85]+')], ''), '')
           AS sales_staff_initials
FROM variance_mart m LEFT JOIN customer_master USING (customer_code)
WHERE target_month = DATE '2026-09-01'
WINDOW factory AS (PARTITION BY factory_code)
QUALIFY cost_budget_variance_rank <= 10
