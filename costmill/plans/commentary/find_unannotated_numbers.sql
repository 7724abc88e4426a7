-- DuckDB has no look-behind, so this walks each text from one possible number to the next.
WITH RECURSIVE rests AS (
    SELECT doc_id, list_reduce(
        [text, '\[\[[^|\]]*\|[^|\]]*\|[^|\]]*\|[^\]]*\]\]', '\p{Nd}{4}年\p{Nd}{1,2}月', 'P\p{Nd}+', '\p{Nd}{6}',
         'rank[\pZ\t-\r\x85]*\p{Nd}+', '順位\p{Nd}+(〜\p{Nd}+)?', '納入先\p{Nd}+'],
        lambda rest, pattern: regexp_replace(rest, pattern, '', 'g')) AS rest
    FROM report_comments
), walk(doc_id, done, place, number) AS (
    SELECT doc_id, 0::BIGINT, 0::BIGINT, NULL::VARCHAR FROM rests
    UNION ALL
    SELECT doc_id, place - 1 + if(glued, 1, length(found)), place, if(glued, NULL, found)
    FROM (
        SELECT doc_id, regexp_extract(rest[done + 1:], '[+-]?\p{Nd}+(\.\p{Nd}+)?') AS found,
               done + strpos(rest[done + 1:], found) AS start, start AS place,
               regexp_matches(rest[start - 1], '[A-Za-z0-9_.]') AS glued
        FROM walk JOIN rests USING (doc_id)
    ) WHERE found != ''
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY place)::INT AS number_no, number,
       regexp_replace(rest[greatest(place - 12, 1):done + 8], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS context
FROM walk JOIN rests USING (doc_id) WHERE number IS NOT NULL
