-- Per landed file: data lines, rows passing the silver rule, rows dropped, resend flag.
SELECT f.file_name, f.landed_at, coalesce(d.data_lines, 0) AS data_lines, coalesce(d.kept, 0) AS kept,
       coalesce(d.data_lines, 0) - coalesce(d.kept, 0) AS dropped, f.file_name LIKE '%-resend.csv' AS is_resend
FROM (SELECT file_name, min(landed_at) AS landed_at FROM sale_feed_lines GROUP BY file_name) f
LEFT JOIN (SELECT file_name, count(*) AS data_lines,
                  count(*) FILTER (WHERE sale_id IS NOT NULL AND price > 0) AS kept
           FROM batch_sales GROUP BY file_name) d USING (file_name)
