SELECT doc_id, claim_no, fields[1] AS token, fields[2] AS factory_code, fields[3] AS product_code, fields[4] AS figure
FROM (
    SELECT *, [regexp_replace(field, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
               FOR field IN parts[:3] || [array_to_string(parts[4:], '|')]] AS fields
    FROM (
        SELECT doc_id, generate_subscripts(markers, 1)::INT AS claim_no, string_split(unnest(markers)[3:-3], '|') AS parts
        FROM (SELECT doc_id, regexp_extract_all(text, '\[\[[^|\]]*\|[^|\]]*\|[^|\]]*\|[^\]]*\]\]') AS markers FROM report_comments)
    )
)
