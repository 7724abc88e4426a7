-- uses: normalize_mentions, dimension_values
WITH numbered AS (
    SELECT *, CASE dim WHEN 'product' THEN regexp_extract(normalized, '^(射出)?(部材)?p0*([1-9][0-9]*)$', 3)
                       WHEN 'customer' THEN regexp_extract(normalized, '^納入先?0*([1-9][0-9]*)$', 1) END AS digits,
           if(length(digits) = 1, '0' || digits, digits) AS padded,
           if(dim = 'product', '射出部材P' || padded, '納入先' || padded || '株式会社') AS canonical
    FROM normalize_mentions
)
SELECT n.dim, text, canonical, value IS NOT NULL AS in_master, mentions
FROM numbered n LEFT JOIN dimension_values d ON d.dim = n.dim AND value = canonical WHERE digits != ''
