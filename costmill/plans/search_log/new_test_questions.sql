-- uses: request_findings
SELECT normalized, first(question ORDER BY ts, log_id) AS example, min(ts) AS first_asked_at,
       count(DISTINCT request_id) AS requests, list_sort(list(DISTINCT kind)) AS kinds
FROM request_findings JOIN normal_forms ON raw = question
WHERE normalized != '' AND normalized NOT IN (SELECT normalized FROM question_cases JOIN normal_forms ON raw = question)
GROUP BY ALL
