SELECT doc_id, file_name,
       regexp_full_match(regexp_replace(file_name, '\.[^.]*$', ''), '[1-9][0-9]{3}-(0[1-9]|1[0-2])') AS name_ok,
       if(name_ok, TRY_CAST(file_name[:7] || '-01' AS DATE), NULL) AS target_month, length(text)::INT AS chars, text
FROM report_comments
