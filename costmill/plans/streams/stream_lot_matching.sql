SELECT lot_id, CASE WHEN p.n IS NULL THEN 'runs_only' WHEN r.n IS NULL THEN 'cost_only' ELSE 'matched' END AS state,
       coalesce(p.n, 0) AS postings, coalesce(r.n, 0) AS runs,
       coalesce(cost, 0)::DECIMAL(28, 2) AS material_cost, coalesce(kg, 0)::DECIMAL(28, 3) AS qty_kg,
       if(state = 'matched', material_cost::DOUBLE / nullif(qty_kg, 0), NULL) AS cost_per_kg,
       if(state = 'matched', greatest(p.seen, r.seen), NULL) AS matched_at
FROM (
    SELECT lot_id, count(*) AS n, sum(amount) AS cost, min(loaded_at) AS seen
    FROM cost_postings WHERE cost_item = 'material' GROUP BY ALL
) p
FULL JOIN (SELECT lot_id, count(*) AS n, sum(qty_kg) AS kg, min(loaded_at) AS seen FROM production_runs GROUP BY ALL) r USING (lot_id)
WHERE lot_id IS NOT NULL
