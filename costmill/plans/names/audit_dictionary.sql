-- uses: normal_forms, dimension_values
WITH aliases AS (
    SELECT t.dim, normalized, list_sort(list(DISTINCT canonical)) AS canonicals, count(*) AS entries,
           bool_or(value IS NULL) AS dangling
    FROM search_terms t JOIN normal_forms ON raw = alias
    LEFT JOIN dimension_values d ON d.dim = t.dim AND value = canonical
    WHERE t.dim IN ('factory', 'product', 'customer') GROUP BY ALL
), official AS (
    SELECT dim, normalized, list(value) AS names FROM dimension_values JOIN normal_forms ON raw = value GROUP BY ALL
)
SELECT dim, normalized AS normalized_alias,
       [p FOR p IN [if(normalized = '', 'blank', NULL), if(len(canonicals) > 1, 'conflict', NULL),
                    if(dangling, 'dangling', NULL), if(entries > len(canonicals), 'repeated', NULL),
                    if(normalized != '' AND NOT list_has_all(canonicals, names), 'shadowed', NULL)] IF p IS NOT NULL] AS problems,
       canonicals, entries
FROM aliases LEFT JOIN official USING (dim, normalized) WHERE len(problems) > 0
