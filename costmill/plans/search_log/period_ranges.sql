-- uses: logged_conditions
-- Every valid token in use, on every day on which it was used.
WITH asked(token, today) AS (
    SELECT coalesce(c ->> '$.period', 'last_month'), ts::DATE FROM logged_conditions
    UNION SELECT expected.period, asked_on FROM question_cases
), parts AS (
    SELECT *, date_trunc('month', today)::DATE AS now, year(today) - (month(today) < 4)::INT AS fy,
           [TRY_CAST(x AS INT) FOR x IN regexp_extract_all(token, '[0-9]+')] AS n,
           regexp_replace(regexp_replace(token, '\b[1-9][0-9]{3}\b', '<Y>', 'g'), '\b(0?[1-9]|1[0-2])\b', '<M>', 'g') AS form
    FROM asked WHERE token NOT LIKE '%9999%' AND token NOT LIKE '%<%'
), spans AS (
    SELECT *, CASE
        WHEN form = 'this_month' THEN (now, 1)
        WHEN form = 'last_month' THEN ((now - to_months(1))::DATE, 1)
        WHEN form = 'month(<Y>-<M>)' THEN (make_date(n[1], n[2], 1), 1)
        WHEN form = 'month(<M>)' THEN (make_date(year(now) - (n[1] > month(now))::INT, n[1], 1), 1)
        WHEN regexp_full_match(token, 'last_n_months\([0-9]{1,2}\)') THEN ((now - to_months(n[1]))::DATE, n[1])
        WHEN form = 'range(<Y>-<M>,<Y>-<M>)' THEN (make_date(n[1], n[2], 1), (n[3] - n[1]) * 12 + n[4] - n[2] + 1)
        WHEN form = 'fiscal_year(<Y>)' THEN (make_date(n[1], 4, 1), 12)
        WHEN form = 'previous_fiscal_year' THEN (make_date(fy - 1, 4, 1), 12)
        WHEN form = 'current_fiscal_year' THEN (make_date(fy, 4, 1), greatest((month(now) + 8) % 12, 1))
        WHEN form IN ('fiscal_half(H1)', 'fiscal_half(H2)') THEN (make_date(fy, [4, 10][n[1]], 1), 6)
        WHEN form IN ('fiscal_half(<Y>,H1)', 'fiscal_half(<Y>,H2)') THEN (make_date(n[1], [4, 10][n[2]], 1), 6)
    END::STRUCT(opens DATE, months INT) AS span
    FROM parts
)
SELECT token, today, span.opens AS start_month, (span.opens + to_months(span.months - 1))::DATE AS end_month,
       CASE WHEN form LIKE 'month%' THEN strftime(start_month, 'month(%Y-%m)')
            WHEN form LIKE 'range%' THEN strftime(start_month, 'range(%Y-%m,') || strftime(end_month, '%Y-%m)')
            WHEN form LIKE 'last_n%' THEN format('last_n_months({})', n[1])
            WHEN form = 'previous_fiscal_year' THEN format('fiscal_year({})', fy - 1)
            ELSE replace(token, '(H', format('({},H', fy)) END AS canonical,
       now BETWEEN start_month AND end_month AS provisional
FROM spans WHERE span.months BETWEEN 1 AND 36
