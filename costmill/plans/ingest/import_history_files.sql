-- uses: imported_history
SELECT feed, month, factory_code, file_id AS source_file_id, count(*) AS row_count,
       coalesce(sum(qty_kg)::DECIMAL(28, 3), sum(amount)::DECIMAL(28, 3), 0) AS control_total
FROM imported_history WHERE factory_code IS NOT NULL GROUP BY ALL
