-- uses: cost_view
SELECT row_number() OVER (ORDER BY value DESC, product_name)::INT AS position, *,
       (value - prev_value)::DECIMAL(28, 2) AS diff, diff::DOUBLE / nullif(abs(prev_value), 0) AS rate
FROM (
    SELECT product_name, sum(if(year(target_month) = 2026, total_cost, 0))::DECIMAL(28, 2) AS value,
           sum(if(year(target_month) = 2025, total_cost, 0))::DECIMAL(28, 2) AS prev_value
    FROM cost_view WHERE factory_name = '本社第一工場' AND target_month IN ('2025-09-01', '2026-09-01') GROUP BY ALL
) QUALIFY position <= 200
