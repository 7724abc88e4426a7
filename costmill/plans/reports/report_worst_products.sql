-- uses: report_facts
SELECT target_month, factory_code, factory_name, cost_budget_variance_rank AS rank, product_code, product_name,
       customer_name, cost_budget_status,
       f['total_cost_man']::DECIMAL(28, 1) AS total_cost_man, f['budget_cost_man']::DECIMAL(28, 1) AS budget_cost_man,
       f['variance_man']::DECIMAL(28, 1) AS variance_man, f['variance_pct']::DECIMAL(28, 1) AS variance_pct,
       f['direct_material_share_pct']::DECIMAL(28, 1) AS direct_material_share_pct,
       f['defect_rate_pct']::DECIMAL(28, 1) AS defect_rate_pct, f['productivity_vs_standard'] AS productivity_vs_standard,
       f['prior_year_cost_man']::DECIMAL(28, 1) AS prior_year_cost_man, f['cost_yoy_man']::DECIMAL(28, 1) AS cost_yoy_man,
       f['cost_yoy_pct']::DECIMAL(28, 1) AS cost_yoy_pct,
       coalesce(if(variance_pct > 0, '+', '') || variance_pct::VARCHAR || '%', '予算なし') AS variance_pct_text
FROM variance_mart
JOIN (
    SELECT target_month, factory_code, product_code, map_from_entries(list((figure, value))) AS f
    FROM report_facts WHERE level = 'product' GROUP BY ALL
) USING (target_month, factory_code, product_code)
WHERE cost_budget_variance_rank <= 10
