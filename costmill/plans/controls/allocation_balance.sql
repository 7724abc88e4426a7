-- uses: cost_view, unallocated_pools
WITH amounts AS (
    SELECT CASE WHEN cost_item = 'material' THEN 'material'
                WHEN cost_item IN ('power', 'labor', 'depreciation', 'rent') THEN 'overhead'
                ELSE 'other' END AS kind,
           amount AS source,
           if(kind = 'other' OR kind = 'material' AND produced IS NULL, amount, 0) AS stuck
    FROM cost_postings LEFT JOIN (SELECT DISTINCT lot_id, true AS produced FROM production_runs) USING (lot_id)
    UNION ALL BY NAME SELECT 'budget' AS kind, amount AS source FROM budget_lines WHERE budget_kind = 'cost'
    UNION ALL BY NAME SELECT kind, amount AS stuck FROM unallocated_pools
    UNION ALL BY NAME SELECT 'material' AS kind, direct_material_cost AS spread FROM cost_view
    UNION ALL BY NAME SELECT 'overhead' AS kind, indirect_cost AS spread FROM cost_view
    UNION ALL BY NAME SELECT 'budget' AS kind, budget_cost AS spread FROM cost_view
    UNION ALL BY NAME SELECT unnest(['material', 'overhead', 'other', 'budget']) AS kind
)
SELECT kind, coalesce(sum(source), 0)::DECIMAL(28, 2) AS source_total,
       coalesce(sum(spread), 0)::DECIMAL(28, 2) AS allocated,
       coalesce(sum(stuck), 0)::DECIMAL(28, 2) AS unallocated,
       (source_total - allocated - unallocated)::DECIMAL(28, 2) AS rounding
FROM amounts GROUP BY kind
