-- uses: report_facts
SELECT target_month, factory_code, coalesce(factory_name, factory_code) AS factory_name,
       f['product_count']::BIGINT AS product_count, f['over_budget_count']::BIGINT AS over_budget_count,
       f['no_budget_count']::BIGINT AS no_budget_count,
       f['total_cost_man']::DECIMAL(28, 1) AS total_cost_man, f['budget_cost_man']::DECIMAL(28, 1) AS budget_cost_man,
       f['variance_man']::DECIMAL(28, 1) AS variance_man, f['variance_pct']::DECIMAL(28, 1) AS variance_pct
FROM (
    SELECT target_month, factory_code, map_from_entries(list((figure, value))) AS f
    FROM report_facts WHERE level = 'factory' GROUP BY ALL
) LEFT JOIN factory_master USING (factory_code)
