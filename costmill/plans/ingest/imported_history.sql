-- uses: newest_uploads
-- The four history feeds after an import, in staging columns.
SELECT * FROM (
    SELECT 'cost' AS feed, posting_month AS month, factory_code, cost_item, lot_id, amount FROM cost_postings
    UNION ALL BY NAME SELECT 'production' AS feed, target_month AS month, * EXCLUDE (target_month, loaded_at) FROM production_runs
    UNION ALL BY NAME SELECT 'sales' AS feed, target_month AS month, factory_code, product_code, amount FROM product_sales
    UNION ALL BY NAME
    SELECT 'budget' AS feed, target_month AS month, factory_code, machine_code, amount FROM budget_lines WHERE budget_kind = 'cost'
) ANTI JOIN newest_uploads USING (feed, month, factory_code)
UNION ALL BY NAME SELECT * FROM newest_uploads
