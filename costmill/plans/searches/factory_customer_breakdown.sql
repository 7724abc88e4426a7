-- uses: cost_view
SELECT row_number() OVER (ORDER BY value DESC, factory_name, customer_name NULLS LAST)::INT AS position, *,
       count(*) OVER () AS group_count
FROM (
    SELECT factory_name, customer_name, (sum(total_cost) - sum(budget_cost))::DECIMAL(28, 2) AS value
    FROM cost_view WHERE target_month BETWEEN '2026-04-01' AND '2026-09-01' GROUP BY ALL
) QUALIFY position <= 200
