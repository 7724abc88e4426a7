SELECT posting_month, factory_code,
       if(cost_item IN ('material', 'power', 'labor', 'depreciation', 'rent'), cost_item, 'other') AS item,
       count(*) AS postings, coalesce(sum(p.amount), 0)::DECIMAL(28, 2) AS amount, count(*) FILTER (late) AS late_postings,
       coalesce(sum(p.amount) FILTER (late), 0)::DECIMAL(28, 2) AS late_amount, max(loaded_at) AS last_loaded_at
FROM (SELECT *, date_diff('month', posting_month, loaded_at) >= 2 AS late FROM cost_postings) p GROUP BY ALL
