-- uses: master_entries
WITH used(source_table, dim, code) AS (
    SELECT 'production_runs', 'factory', factory_code FROM production_runs
    UNION ALL SELECT 'production_runs', 'product', product_code FROM production_runs
    UNION ALL SELECT 'cost_postings', 'factory', factory_code FROM cost_postings
    UNION ALL SELECT 'budget_lines', 'factory', factory_code FROM budget_lines
    UNION ALL SELECT 'budget_lines', 'customer', customer_code FROM budget_lines
    UNION ALL SELECT 'product_sales', 'factory', factory_code FROM product_sales
    UNION ALL SELECT 'product_sales', 'product', product_code FROM product_sales
    UNION ALL SELECT 'product_master', 'customer', customer_code FROM product_master
)
SELECT source_table, u.dim, u.code, if(m.code IS NULL, 'missing', 'unnamed') AS problem, count(*) AS row_count
FROM used u LEFT JOIN master_entries m ON m.dim = u.dim AND m.code = u.code
WHERE u.code IS NOT NULL AND m.name IS NULL GROUP BY ALL
