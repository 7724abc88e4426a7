SELECT posting_month, factory_code, cost_item, lot_id, amount, count(*) AS copies, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, (sum(amount) - amount)::DECIMAL(28, 2) AS excess_amount
FROM cost_postings WHERE amount != 0
GROUP BY posting_month, factory_code, cost_item, lot_id, amount HAVING count(*) >= 2
