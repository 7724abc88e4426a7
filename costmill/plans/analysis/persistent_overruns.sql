-- uses: variance_mart
WITH overruns AS (
    SELECT *, lag(target_month) OVER (PARTITION BY factory_code, product_code ORDER BY target_month) + INTERVAL 1 MONTH
                  IS DISTINCT FROM target_month AS opens
    FROM variance_mart WHERE cost_budget_status = 'OVER_BUDGET'
), streaks AS (
    SELECT *, max(target_month) FILTER (opens) OVER (PARTITION BY factory_code, product_code ORDER BY target_month) AS start_month
    FROM overruns
)
SELECT factory_code, product_code, start_month, max(target_month) AS end_month, count(*)::INT AS months,
       sum(cost_budget_variance_amount)::DECIMAL(28, 2) AS variance_amount, min(cost_budget_variance_rank) AS worst_rank
FROM streaks GROUP BY ALL HAVING count(*) >= 3
