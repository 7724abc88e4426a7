-- uses: verify_claims, find_unannotated_numbers
SELECT doc_id, target_month, count(verdict) AS claims, count(*) FILTER (verdict != 'UNKNOWN_REF') AS checked,
       count(*) FILTER (verdict != 'PASS') AS failed_claims, count(number) AS unannotated,
       failed_claims + unannotated AS failures,
       CASE WHEN target_month IS NULL THEN 'BAD_NAME'
            WHEN target_month NOT IN (SELECT target_month FROM variance_mart) THEN 'NO_DATA'
            WHEN failures > 0 THEN 'FAIL' ELSE 'PASS' END AS result
FROM read_commentary_files
LEFT JOIN (FROM verify_claims UNION ALL BY NAME FROM find_unannotated_numbers) USING (doc_id)
GROUP BY doc_id, target_month
