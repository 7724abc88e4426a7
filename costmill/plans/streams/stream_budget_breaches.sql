WITH spending AS (
    SELECT posting_month, factory_code, loaded_at,
           sum(coalesce(amount, 0)) OVER (PARTITION BY posting_month, factory_code ORDER BY loaded_at) AS spent,
           sum(coalesce(amount, 0)) OVER (PARTITION BY posting_month, factory_code) AS in_the_end
    FROM cost_postings
), budgets AS (
    SELECT target_month AS posting_month, factory_code, sum(amount)::DECIMAL(28, 2) AS budget
    FROM budget_lines WHERE budget_kind = 'cost' GROUP BY ALL
)
SELECT posting_month, factory_code, budget, loaded_at AS breached_at, spent::DECIMAL(28, 2) AS spent_at_breach,
       in_the_end::DECIMAL(28, 2) AS spent_final, in_the_end > budget AS still_over
FROM spending JOIN budgets USING (posting_month, factory_code) WHERE budget > 0 AND spent > budget
QUALIFY row_number() OVER (PARTITION BY posting_month, factory_code ORDER BY loaded_at) = 1
