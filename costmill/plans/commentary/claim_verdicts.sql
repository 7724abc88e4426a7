-- uses: extract_claims, read_commentary_files, report_facts
WITH claims AS (
    SELECT c.*, target_month, if(product_code = '*', 'factory', 'product') AS level,
           ltrim(translate(token, '０１２３４５６７８９', '0123456789'), '+') AS number,
           TRY_CAST(number AS DECIMAL(32, 15)) AS claimed
    FROM extract_claims c JOIN read_commentary_files USING (doc_id)
)
SELECT claims.*, value AS expected,
       CASE WHEN f.figure IS NULL THEN 'UNKNOWN_REF'
            WHEN NOT regexp_full_match(number, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'NOT_A_NUMBER'
            WHEN value IS NULL THEN 'EXPECTED_NULL'
            WHEN claimed IS DISTINCT FROM value::DECIMAL(32, 15) THEN 'VALUE_MISMATCH'
            WHEN f.figure IN ('variance_man', 'variance_pct', 'cost_yoy_man', 'cost_yoy_pct')
                 AND (value > 0 AND token[1] != '+' OR value < 0 AND token[1] != '-') THEN 'SIGN_ERROR'
            ELSE 'PASS' END AS verdict
FROM claims LEFT JOIN report_facts f USING (level, target_month, factory_code, product_code, figure)
