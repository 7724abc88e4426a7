-- uses: stage_upload_files
-- For each feed, month and factory, the staged rows of the newest file.
SELECT s.* EXCLUDE (product_name, customer_code, standard_kg_per_hour)
FROM stage_upload_files s JOIN upload_files USING (file_id) WHERE s.feed != 'product'
QUALIFY rank() OVER (PARTITION BY s.feed, month, factory_code ORDER BY uploaded_at DESC, file_id DESC) = 1
