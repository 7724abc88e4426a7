-- uses: stage_upload_files
WITH winners AS (
    SELECT product_code, product_name, customer_code, standard_kg_per_hour, file_id AS source_file_id
    FROM stage_upload_files s JOIN upload_files USING (file_id) WHERE s.feed = 'product'
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT w.*, CASE WHEN m.product_code IS NULL THEN 'inserted'
                 WHEN w.product_name IS DISTINCT FROM m.product_name OR w.customer_code IS DISTINCT FROM m.customer_code
                      OR w.standard_kg_per_hour IS DISTINCT FROM m.standard_kg_per_hour THEN 'updated'
                 ELSE 'unchanged' END AS change
FROM winners w LEFT JOIN product_master m ON m.product_code = w.product_code
UNION ALL BY NAME SELECT *, 'unchanged' AS change FROM product_master ANTI JOIN winners USING (product_code)
