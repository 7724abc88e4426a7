-- uses: read_commentary_files, variance_mart
WITH lines AS (
    SELECT *, count(*) FILTER (line LIKE '■%') OVER (PARTITION BY doc_id ORDER BY line_no)::INT AS section_no
    FROM (
        SELECT doc_id, target_month, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS lines FROM read_commentary_files)
    )
), sections AS (
    SELECT doc_id, section_no, target_month, string_agg(line, chr(10) ORDER BY line_no) AS text,
           regexp_extract_all(first(line ORDER BY line_no), '（([0-9]+)）', 1)[-1] AS factory_code,
           string_agg(regexp_extract(line, '^【(主要差異|要因|コメント|次月アクション)】'), '' ORDER BY line_no)
               = '【主要差異】【要因】【コメント】【次月アクション】' AS headings_ok
    FROM lines WHERE section_no > 0 GROUP BY doc_id, section_no, target_month
), markers AS (
    SELECT *, [regexp_replace(field, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR field IN string_split(marker, '|')] AS fields
    FROM (SELECT *, unnest(regexp_extract_all(text, '\[\[[^|\]]*\|[^|\]]*\|[^|\]]*\|[^\]]*\]\]')) AS marker FROM sections)
), cited AS (
    SELECT DISTINCT doc_id, section_no, product_code, cost_budget_variance_rank AS rank
    FROM (SELECT *, fields[3] AS product_code FROM markers WHERE fields[2] = factory_code)
    JOIN variance_mart USING (target_month, factory_code, product_code)
)
SELECT doc_id, section_no, factory_code, headings_ok, count(rank) AS cited_products,
       count(*) FILTER (rank > 10) AS outside_worst_ten, count(*) FILTER (rank = 1) > 0 AS cites_worst
FROM sections LEFT JOIN cited USING (doc_id, section_no) GROUP BY ALL
