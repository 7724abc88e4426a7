-- uses: normal_forms
SELECT dim, text, normalized, count(*) AS mentions
FROM logged_filters JOIN normal_forms ON raw = text
WHERE stage = 'interpret' AND dim IN ('factory', 'product', 'customer') GROUP BY ALL
