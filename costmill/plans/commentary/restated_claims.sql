-- uses: claim_verdicts
SELECT doc_id, claim_no, target_month, factory_code, product_code, figure, token,
       old_value, expected AS new_value, verdict = 'PASS' AS up_to_date
FROM claim_verdicts
JOIN (
    WITH production_runs AS (SELECT * FROM main.production_runs WHERE loaded_at < TIMESTAMP '2026-10-01'),
    cost_postings AS (SELECT * FROM main.cost_postings WHERE loaded_at < TIMESTAMP '2026-10-01'),
    budget_lines AS (SELECT * FROM main.budget_lines WHERE loaded_at < TIMESTAMP '2026-10-01'),
    product_sales AS (SELECT * FROM main.product_sales WHERE loaded_at < TIMESTAMP '2026-10-01')
    SELECT doc_id, claim_no, expected AS old_value FROM (${claim_verdicts})
) USING (doc_id, claim_no)
WHERE old_value IS DISTINCT FROM expected
