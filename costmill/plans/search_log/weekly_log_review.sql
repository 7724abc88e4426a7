-- uses: request_findings
SELECT date_trunc('week', ts)::DATE AS week_start, kind, subject, asked, chosen, count(DISTINCT request_id) AS requests
FROM request_findings GROUP BY ALL
