-- uses: tag_question_terms
WITH rules(term, step, cues, metric, compare) AS (
    VALUES ('原価', 1, '材料', 'direct_material_cost', NULL), ('原価', 2, '間接|加工', 'indirect_cost', NULL),
           ('原価', 3, 'kg|単価|原単位', 'cost_per_kg', NULL), ('原価', 4, '', 'total_cost', NULL),
           ('差異', 1, '前年|去年', 'total_cost', 'prev_year'), ('差異', 2, '率|%', 'cost_budget_variance_rate', NULL),
           ('差異', 3, '', 'cost_budget_variance', NULL),
           ('予算', 1, '差|オーバー|超過', 'cost_budget_variance', NULL), ('予算', 2, '', 'budget_cost', NULL)
)
SELECT log_id, term, rules.metric, rules.compare, cues = '' AS default_used
FROM tag_question_terms JOIN logged_conditions USING (log_id) JOIN normal_forms ON raw = question JOIN rules USING (term)
WHERE dim = 'metric' AND regexp_matches(normalized, cues)
QUALIFY row_number() OVER (PARTITION BY log_id, term ORDER BY step) = 1
