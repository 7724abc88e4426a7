-- uses: cost_view
SELECT level, (year(target_month) - (month(target_month) < 4)::INT)::INT AS fiscal_year,
       if(level LIKE '%half%', if(month(target_month) BETWEEN 4 AND 9, 'H1', 'H2'), '*') AS half,
       if(level LIKE '%factory', v.factory_code, '*') AS factory_code,
       count(DISTINCT product_code) AS products,
       sum(v.total_cost)::DECIMAL(28, 2) AS total_cost, sum(v.budget_cost)::DECIMAL(28, 2) AS budget_cost,
       sum(v.total_cost - v.budget_cost)::DECIMAL(28, 2) AS variance,
       sum(v.total_cost - v.budget_cost)::DOUBLE / nullif(sum(v.budget_cost), 0) AS variance_rate,
       sum(v.total_cost)::DOUBLE / nullif(sum(production_qty_kg), 0) AS cost_per_kg
FROM (SELECT *, unnest(['year_half_factory', 'year_half', 'year_factory', 'year']) AS level FROM cost_view) v
GROUP BY 1, 2, 3, 4
