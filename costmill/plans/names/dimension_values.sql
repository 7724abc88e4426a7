-- uses: master_entries
SELECT dim, name AS value, count(*) AS code_count, min(code) AS first_code
FROM master_entries WHERE name IS NOT NULL GROUP BY ALL
