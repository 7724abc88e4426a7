WITH material AS (SELECT * FROM cost_postings WHERE cost_item = 'material')
SELECT lot_id, 'no_runs' AS problem, min(factory_code) AS factory_code, min(posting_month) AS first_month,
       max(posting_month) AS last_month, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       NULL::DECIMAL(28, 3) AS qty_kg
FROM material ANTI JOIN production_runs USING (lot_id) WHERE lot_id IS NOT NULL GROUP BY lot_id
UNION ALL
SELECT lot_id, 'no_cost', min(factory_code), min(target_month), max(target_month), count(*), NULL,
       coalesce(sum(qty_kg), 0)::DECIMAL(28, 3)
FROM production_runs ANTI JOIN material USING (lot_id) WHERE lot_id IS NOT NULL GROUP BY lot_id
