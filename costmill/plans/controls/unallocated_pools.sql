WITH pools AS (
    SELECT 'overhead' AS kind, posting_month AS month, factory_code, NULL AS machine_code, sum(amount) AS amount
    FROM cost_postings WHERE cost_item IN ('power', 'labor', 'depreciation', 'rent') GROUP BY ALL
    UNION ALL
    SELECT 'budget', target_month, factory_code, machine_code, sum(amount)
    FROM budget_lines WHERE budget_kind = 'cost' GROUP BY ALL
)
SELECT kind, month, p.factory_code, p.machine_code,
       if(count(r.product_code) = 0, 'no_runs', 'no_hours') AS reason, coalesce(amount, 0)::DECIMAL(28, 2) AS amount
FROM pools p
LEFT JOIN production_runs r
    ON r.target_month = month AND r.factory_code = p.factory_code AND (kind = 'overhead' OR r.machine_code = p.machine_code)
GROUP BY kind, month, p.factory_code, p.machine_code, p.amount
HAVING coalesce(sum(hours), 0) = 0
