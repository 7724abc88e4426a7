-- uses: check_upload_files
-- The data lines of accepted files, with a map from header to non-empty field, and why a line is rejected.
WITH records AS (
    SELECT l.*, required, len(fields) = len(headers) AS well_shaped,
           map(known, [nullif(fields[list_position(headers, h)], '') FOR h IN known]) AS f
    FROM upload_lines l JOIN upload_headers USING (file_id)
    SEMI JOIN (SELECT file_id FROM check_upload_files WHERE status = 'accepted') USING (file_id)
    WHERE line_no > 1 AND raw_line != ''
)
SELECT *, CASE
    WHEN well_shaped IS NOT TRUE THEN 'bad_shape'
    WHEN list_bool_or([f[h] IS NULL FOR h IN required]) THEN 'missing_value'
    WHEN NOT regexp_full_match(f['年月'], '[1-9][0-9]{3}([-/](0?[1-9]|1[0-2])|年(0?[1-9]|1[0-2])月)') THEN 'bad_month'
    WHEN list_bool_or([
        NOT regexp_full_match(n[1], '-?[0-9]+(\.[0-9]+)?')
        OR length(ltrim(split_part(n[1], '.', 1), '-0')) > n[2] OR length(rtrim(split_part(n[1], '.', 2), '0')) > n[3]
        FOR n IN [(replace(f['金額'], ',', ''), 16, 2), (replace(f['生産時間'], ',', ''), 10, 2),
                  (replace(f['生産量kg'], ',', ''), 15, 3), (replace(f['不良量kg'], ',', ''), 15, 3),
                  (replace(f['標準kg毎時'], ',', ''), 9, 3)]
    ]) THEN 'bad_number'
END AS reason
FROM records
