-- uses: upload_records
SELECT file_id, line_no, feed, make_date(f['年月'][:4]::INT, rtrim(f['年月'][6:], '月')::INT, 1) AS month,
       f['部門CD'] AS factory_code, f['マシンCD'] AS machine_code, f['製品CD'] AS product_code, f['ロットNo'] AS lot_id,
       f['費目'] AS cost_item, replace(f['金額'], ',', '')::DECIMAL(18, 2) AS amount,
       replace(f['生産時間'], ',', '')::DECIMAL(12, 2) AS hours, replace(f['生産量kg'], ',', '')::DECIMAL(18, 3) AS qty_kg,
       replace(f['不良量kg'], ',', '')::DECIMAL(18, 3) AS defect_kg, f['製品名'] AS product_name, f['顧客CD'] AS customer_code,
       replace(f['標準kg毎時'], ',', '')::DECIMAL(12, 3) AS standard_kg_per_hour
FROM upload_records WHERE reason IS NULL
