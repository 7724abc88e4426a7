-- uses: variance_mart
WITH products AS (
    SELECT m.*, cost_budget_variance_amount AS variance, defect_kg,
           hours::DECIMAL(20, 2) * standard_kg_per_hour AS standard_kg
    FROM variance_mart m
    LEFT JOIN production_kpis USING (target_month, factory_code, product_code)
    LEFT JOIN product_master USING (product_code)
), factories AS (
    SELECT target_month, factory_code, count(*) AS n, count(*) FILTER (cost_budget_status = 'OVER_BUDGET') AS n_over,
           count(*) FILTER (cost_budget_status = 'NO_BUDGET') AS n_none,
           sum(total_cost) AS total_cost, sum(budget_cost) AS budget_cost, sum(variance) AS variance
    FROM products GROUP BY ALL
), quotients AS (
    SELECT 'product' AS level, target_month, factory_code, product_code, unnest([
        ('total_cost_man', total_cost, 10000, 1),
        ('budget_cost_man', budget_cost, 10000, 1),
        ('variance_man', variance, 10000, 1),
        ('variance_pct', variance * 100, budget_cost, 1),
        ('direct_material_share_pct', direct_material_cost * 100, total_cost, 1),
        ('defect_rate_pct', defect_kg * 100, production_qty_kg, 1),
        ('productivity_vs_standard', production_qty_kg, standard_kg, 2),
        ('prior_year_cost_man', prior_year_total_cost, 10000, 1),
        ('cost_yoy_man', cost_yoy_amount, 10000, 1),
        ('cost_yoy_pct', cost_yoy_amount * 100, prior_year_total_cost, 1),
        ('rank', cost_budget_variance_rank, 1, 0)
    ]::STRUCT(figure VARCHAR, above DECIMAL(32, 5), below DECIMAL(32, 5), places INT)[]) AS q
    FROM products
    UNION ALL
    SELECT 'factory', target_month, factory_code, '*', unnest([
        ('product_count', n, 1, 0),
        ('over_budget_count', n_over, 1, 0),
        ('no_budget_count', n_none, 1, 0),
        ('total_cost_man', total_cost, 10000, 1),
        ('budget_cost_man', budget_cost, 10000, 1),
        ('variance_man', variance, 10000, 1),
        ('variance_pct', variance * 100, budget_cost, 1)
    ]::STRUCT(figure VARCHAR, above DECIMAL(32, 5), below DECIMAL(32, 5), places INT)[])
    FROM factories
), whole_numbers AS (
    SELECT *, (q.above * 100000)::HUGEINT * [1, 10, 100][q.places + 1] AS a, nullif((q.below * 100000)::HUGEINT, 0) AS b
    FROM quotients
)
SELECT level, target_month, factory_code, product_code, q.figure,
       ((sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))))::DECIMAL(28, 0)
           * [1.00, 0.10, 0.01][q.places + 1])::DECIMAL(28, 2) AS value
FROM whole_numbers
