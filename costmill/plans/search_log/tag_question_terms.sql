-- uses: normal_forms
WITH terms AS (
    SELECT DISTINCT dim, canonical, normalized AS term FROM search_terms JOIN normal_forms ON raw = alias
    WHERE dim IN ('metric', 'dimension', 'compare') AND normalized != ''
), occurrences AS (
    SELECT log_id, dim, canonical, term,
           unnest([i FOR i IN range(1, length(normalized) + 1) IF substr(normalized, i, length(term)) = term]) AS place
    FROM logged_conditions JOIN normal_forms ON raw = question JOIN terms ON contains(normalized, term)
    WHERE stage = 'interpret'
)
SELECT log_id, dim, canonical, term, min(place)::INT AS first_position
FROM occurrences o
WHERE NOT EXISTS (
    SELECT 1 FROM occurrences longer
    WHERE longer.log_id = o.log_id AND length(longer.term) > length(o.term) AND longer.place <= o.place
      AND longer.place + length(longer.term) >= o.place + length(o.term)
) GROUP BY ALL
