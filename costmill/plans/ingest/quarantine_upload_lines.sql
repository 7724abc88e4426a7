-- uses: upload_records
SELECT file_id, line_no, feed, reason, raw_line FROM upload_records WHERE reason IS NOT NULL
