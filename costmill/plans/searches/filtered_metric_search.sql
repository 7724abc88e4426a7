-- uses: cost_view
SELECT row_number() OVER (ORDER BY sum(indirect_cost) DESC, product_name)::INT AS position, product_name,
       sum(indirect_cost)::DECIMAL(28, 2) AS value
FROM cost_view
WHERE target_month BETWEEN '2025-04-01' AND '2026-03-01' AND factory_name = '本社第一工場'
  AND product_name IN ('射出部材P01', '射出部材P02')
GROUP BY product_name
