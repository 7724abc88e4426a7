-- uses: report_worst_products
SELECT m.target_month, m.factory_code, m.factory_name, m.product_code, m.product_name, m.cost_budget_status,
       cost_budget_variance_rank, cost_budget_variance_amount, cost_budget_variance_rate,
       format('【原価アラート】{} {} {} 予算差異 +{}円（{}）', strftime(m.target_month, '%Y-%m'), m.factory_name,
              m.product_name, cost_budget_variance_amount::VARCHAR, variance_pct_text) AS message
FROM variance_mart m JOIN report_worst_products USING (target_month, factory_code, product_code)
WHERE cost_budget_variance_amount >= 300000
  AND (budget_cost = 0 OR budget_cost > 0 AND cost_budget_variance_amount * 10 >= budget_cost)
