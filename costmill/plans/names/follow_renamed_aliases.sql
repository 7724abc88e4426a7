-- uses: normal_forms, dimension_values
WITH RECURSIVE entries AS (
    SELECT t.dim, a.normalized AS alias, canonical, c.normalized AS next, value IS NOT NULL AS official
    FROM search_terms t JOIN normal_forms a ON a.raw = t.alias JOIN normal_forms c ON c.raw = canonical
    LEFT JOIN dimension_values d ON d.dim = t.dim AND value = canonical
    WHERE t.dim IN ('factory', 'product', 'customer') AND a.normalized != ''
    QUALIFY row_number() OVER (PARTITION BY t.dim, a.normalized ORDER BY updated_at DESC NULLS LAST, canonical) = 1
), walk AS (
    SELECT dim, alias AS origin, canonical, next, official, [alias] AS seen FROM entries
    UNION ALL
    SELECT w.dim, origin, e.canonical, e.next, e.official, list_append(seen, e.alias)
    FROM walk w JOIN entries e ON e.dim = w.dim AND e.alias = w.next
    WHERE NOT w.official AND NOT list_contains(seen, w.next)
)
SELECT dim, origin AS normalized_alias,
       CASE WHEN official THEN 'resolved' WHEN list_contains(seen, next) THEN 'loop' ELSE 'dead_end' END AS outcome,
       if(official, canonical, NULL) AS name, if(official, len(seen), NULL)::INT AS hops
FROM walk QUALIFY row_number() OVER (PARTITION BY dim, origin ORDER BY len(seen) DESC) = 1
