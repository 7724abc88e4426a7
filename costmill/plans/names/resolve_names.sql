-- uses: canonicalize_codes
WITH hits AS (
    SELECT m.dim, text, value AS name, 1 AS step FROM normalize_mentions m JOIN dimension_values d ON d.dim = m.dim AND value = text
    UNION ALL
    SELECT dim, text, value, 2
    FROM normalize_mentions JOIN (SELECT * FROM dimension_values JOIN normal_forms ON raw = value) USING (dim, normalized)
    WHERE normalized != ''
    UNION ALL
    SELECT dim, text, canonical, 3
    FROM normalize_mentions
    JOIN (SELECT * FROM search_terms JOIN normal_forms ON raw = alias) USING (dim, normalized)
    JOIN (SELECT dim, value AS canonical FROM dimension_values) USING (dim, canonical)
    WHERE normalized != ''
    UNION ALL
    SELECT dim, text, canonical, 4 FROM canonicalize_codes WHERE in_master
), decided AS (
    SELECT dim, text, step, min(name) AS name, count(DISTINCT name) AS names FROM hits GROUP BY dim, text, step
    QUALIFY step = min(step) OVER (PARTITION BY dim, text)
)
SELECT dim, text, if(names = 1, name, NULL) AS name,
       CASE WHEN names = 1 THEN ['exact', 'normalized', 'alias', 'pattern'][step]
            WHEN names > 1 THEN 'ambiguous' ELSE 'unresolved' END AS method,
       mentions
FROM normalize_mentions LEFT JOIN decided USING (dim, text)
