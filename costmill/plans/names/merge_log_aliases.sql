-- uses: weekly_log_review
WITH votes AS (
    SELECT subject AS dim, asked AS alias, chosen AS canonical, sum(requests)::BIGINT AS votes
    FROM weekly_log_review WHERE kind = 'chosen_value' AND asked != '' GROUP BY subject, asked, chosen
    QUALIFY votes * 2 > sum(votes) OVER (PARTITION BY subject, asked)
)
SELECT dim, alias, canonical, 'log' AS source, DATE '2026-10-25' AS updated_at, votes AS requests
FROM votes
SEMI JOIN (SELECT dim, value AS canonical FROM dimension_values) USING (dim, canonical)
ANTI JOIN (SELECT dim, normalized AS alias FROM search_terms t JOIN normal_forms ON raw = t.alias) USING (dim, alias)
