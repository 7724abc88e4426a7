-- uses: verify_commentary
SELECT target_month, count(*) AS docs, count(*) FILTER (result = 'PASS') AS passed_docs,
       sum(checked)::BIGINT AS checked, sum(failures)::BIGINT AS failures,
       last(doc_id ORDER BY written_at, doc_id) AS latest_doc_id, last(result ORDER BY written_at, doc_id) AS latest_result
FROM verify_commentary JOIN report_comments USING (doc_id) WHERE target_month IS NOT NULL GROUP BY target_month
