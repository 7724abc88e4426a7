-- uses: normal_forms
SELECT normalized, count(*) AS asked, (sum(count(*)) OVER ())::BIGINT AS total
FROM logged_conditions JOIN normal_forms ON raw = question
WHERE stage = 'interpret' AND normalized != '' GROUP BY normalized QUALIFY asked * 200 >= total
