-- uses: upload_headers
SELECT file_id, feed,
       CASE WHEN required IS NULL THEN 'unknown_feed'
            WHEN header = '' AND data_lines = 0 THEN 'empty'
            WHEN headers IS NULL OR NOT list_has_all(headers, required)
                 OR len([h FOR h IN headers IF list_contains(known, h)]) > len(list_intersect(headers, known)) THEN 'bad_header'
            WHEN data_lines = 0 THEN 'no_rows' ELSE 'accepted' END AS status,
       data_lines,
       if(status = 'accepted', list_sort([h FOR h IN optional IF NOT list_contains(headers, h)]), NULL) AS missing_headers,
       if(status = 'accepted', list_sort(list_distinct([h FOR h IN headers IF NOT list_contains(known, h)])), NULL) AS extra_headers
FROM upload_headers
JOIN (SELECT file_id, count(*) FILTER (line_no > 1 AND raw_line != '') AS data_lines FROM upload_lines GROUP BY ALL) USING (file_id)
