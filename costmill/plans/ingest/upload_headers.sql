-- uses: upload_lines
WITH feeds(feed, required, optional) AS (
    VALUES ('cost', ['年月', '部門CD'], ['費目', 'ロットNo', '金額']),
           ('production', ['年月', '部門CD', '製品CD'], ['マシンCD', 'ロットNo', '生産時間', '生産量kg', '不良量kg']),
           ('budget', ['年月', '部門CD'], ['マシンCD', '金額']),
           ('sales', ['年月', '部門CD', '製品CD'], ['金額']),
           ('product', ['製品CD'], ['製品名', '顧客CD', '標準kg毎時'])
)
SELECT file_id, feed, raw_line AS header, fields AS headers, required, optional, required || optional AS known
FROM upload_lines LEFT JOIN feeds USING (feed) WHERE line_no = 1
