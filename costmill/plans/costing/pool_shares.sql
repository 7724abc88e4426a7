-- Every share of every pool, rounded with whole-number arithmetic.
WITH takers AS (
    SELECT 'material' AS kind, [lot_id] AS pool_key, target_month, factory_code, product_code,
           NULL AS machine_code, coalesce(sum(qty_kg), 0)::DECIMAL(28, 3) AS weight
    FROM production_runs WHERE lot_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'overhead', [target_month::VARCHAR, factory_code], target_month, factory_code, product_code,
           NULL, coalesce(sum(hours), 0)::DECIMAL(28, 3)
    FROM production_runs GROUP BY ALL
    UNION ALL
    SELECT 'budget', [target_month::VARCHAR, factory_code, machine_code], target_month, factory_code, product_code,
           machine_code, coalesce(sum(hours), 0)::DECIMAL(28, 3)
    FROM production_runs WHERE machine_code IS NOT NULL GROUP BY ALL
), pools AS (
    SELECT 'material' AS kind, [lot_id] AS pool_key, sum(amount) AS amount
    FROM cost_postings WHERE cost_item = 'material' GROUP BY ALL
    UNION ALL
    SELECT 'overhead', [posting_month::VARCHAR, factory_code], sum(amount)
    FROM cost_postings WHERE cost_item IN ('power', 'labor', 'depreciation', 'rent') GROUP BY ALL
    UNION ALL
    SELECT 'budget', [target_month::VARCHAR, factory_code, machine_code], sum(amount)
    FROM budget_lines WHERE budget_kind = 'cost' GROUP BY ALL
), weighed AS (
    SELECT takers.*, coalesce(amount, 0) AS pool, sum(weight) OVER same_pool AS pool_weight, count(*) OVER same_pool AS n
    FROM takers LEFT JOIN pools USING (kind, pool_key)
    WINDOW same_pool AS (PARTITION BY kind, pool_key)
), fractions AS (
    SELECT *, kind = 'material' AND pool_weight = 0 AS equally,
           (pool * 100)::HUGEINT * if(equally, 1, (weight * 1000)::HUGEINT) AS above,
           if(equally, n, (pool_weight * 1000)::HUGEINT) AS below
    FROM weighed
)
SELECT kind, target_month, factory_code, product_code, machine_code, weight, pool_weight, pool,
       if(below = 0, 0, sign(above) * sign(below) * ((2 * abs(above) + abs(below)) // (2 * abs(below))))::DECIMAL(30, 0)
           * 0.01 AS share
FROM fractions
