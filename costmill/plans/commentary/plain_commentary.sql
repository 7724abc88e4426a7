SELECT doc_id, regexp_replace(text, '\[\[([^|\]]*)\|[^|\]]*\|[^|\]]*\|[^\]]*\]\]', '\1', 'g') AS plain_text,
       len(regexp_extract_all(text, '\[\[[^|\]]*\|[^|\]]*\|[^|\]]*\|[^\]]*\]\]')) AS markers
FROM report_comments
