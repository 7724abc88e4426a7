-- uses: master_entries, logged_filters
-- Every name, alias and question with its normalized form. DuckDB has no NFKC, so this covers
-- the compatibility characters of Japanese text: full-width ASCII, half-width kana and ㈱.
WITH texts(raw) AS (
    SELECT name FROM master_entries UNION SELECT text FROM logged_filters
    UNION SELECT alias FROM search_terms UNION SELECT canonical FROM search_terms
    UNION SELECT question FROM search_log UNION SELECT question FROM question_cases
), folded AS (
    SELECT raw, lower(nfc_normalize(replace(translate(
        raw,
        array_to_string([chr(c::INT) FOR c IN range(65281, 65375) || range(65377, 65440)], ''),
        array_to_string([chr(c::INT) FOR c IN range(33, 127)], '')
            || '。「」、・ヲァィゥェォャュョッーアイウエオカキクケコサシスセソタチツテトナニヌネノハヒフヘホマミムメモヤユヨラリルレロワン'
            || chr(12441) || chr(12442)
    ), '㈱', '(株)'))) AS text
    FROM texts WHERE raw IS NOT NULL
)
SELECT raw, translate(regexp_replace(regexp_replace(text, '[\pZ\t-\r\x85]', '', 'g'), '株式会社|\(株\)', '', 'g'),
                      '一二三四五六七八九', '123456789') AS normalized
FROM folded
