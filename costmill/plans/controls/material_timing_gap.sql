WITH traced AS (
    SELECT factory_code, posting_month, start_month, coalesce(amount, 0) AS amount
    FROM cost_postings JOIN (SELECT lot_id, min(target_month) AS start_month FROM production_runs GROUP BY ALL) USING (lot_id)
    WHERE cost_item = 'material'
), flows AS (
    SELECT factory_code, posting_month AS month, amount AS posted, 0 AS started FROM traced
    UNION ALL SELECT factory_code, start_month, 0, amount FROM traced
)
SELECT factory_code, month, sum(posted)::DECIMAL(28, 2) AS posted_amount, sum(started)::DECIMAL(28, 2) AS started_amount,
       sum(sum(posted) - sum(started)) OVER (PARTITION BY factory_code ORDER BY month)::DECIMAL(28, 2) AS balance
FROM flows GROUP BY factory_code, month
