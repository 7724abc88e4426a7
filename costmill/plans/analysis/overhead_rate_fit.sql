WITH points AS (
    SELECT factory_code, month, coalesce(sum(hours), 0)::DOUBLE AS x, coalesce(sum(amount), 0)::DOUBLE AS y
    FROM (
        SELECT factory_code, target_month AS month, hours FROM production_runs
        UNION ALL BY NAME
        SELECT factory_code, posting_month AS month, amount FROM cost_postings
        WHERE cost_item IN ('power', 'labor', 'depreciation', 'rent')
    ) WHERE month < DATE '2026-10-01' GROUP BY ALL
)
SELECT factory_code, count(*) AS months, regr_intercept(y, x) AS fixed_cost, regr_slope(y, x) AS cost_per_hour,
       if(count(DISTINCT y) > 1, corr(y, x) ^ 2, NULL) AS r_squared
FROM points GROUP BY ALL HAVING count(*) >= 6 AND count(DISTINCT x) > 1
