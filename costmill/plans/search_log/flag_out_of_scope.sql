-- uses: normal_forms
WITH hits AS (
    SELECT log_id, list_sort(list(DISTINCT canonical)) AS topics, list_sort(list(DISTINCT term)) AS terms
    FROM logged_conditions JOIN normal_forms ON raw = question
    JOIN (
        SELECT canonical, normalized AS term FROM search_terms JOIN normal_forms ON raw = alias
        WHERE dim = 'out_of_scope' AND normalized != ''
    ) ON contains(normalized, term) GROUP BY ALL
)
SELECT log_id, hits.terms IS NOT NULL AS out_of_scope, coalesce(topics, []) AS topics, coalesce(terms, []) AS terms,
       '「' || array_to_string(hits.terms, '」「') || '」は検索できません。代わりに'
           || CASE WHEN list_contains(hits.topics, 'cost_item') THEN '間接費の合計'
                   WHEN list_contains(hits.topics, 'machine_worker') THEN '工場・製品・顧客ごとの内訳'
                   ELSE '原価と予算' END || 'を調べられます。' AS message
FROM logged_conditions LEFT JOIN hits USING (log_id) WHERE stage = 'interpret'
