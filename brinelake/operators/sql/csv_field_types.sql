, field_values AS (
    SELECT s.file_name, n.field, CASE n.field
               WHEN 'sale_id' THEN sale_id WHEN 'sold_at' THEN sold_at WHEN 'customer_id' THEN customer_id
               WHEN 'product' THEN product WHEN 'category' THEN category WHEN 'price' THEN price
               WHEN 'quantity' THEN quantity ELSE channel END AS v
    FROM bronze_batch_text s
    CROSS JOIN (SELECT unnest(['sale_id', 'sold_at', 'customer_id', 'product', 'category', 'price', 'quantity', 'channel']) AS field) n
),
fits AS (
    SELECT file_name, field,
           bool_and(regexp_full_match(v, '[+-]?[0-9]+')) AS is_integer,
           bool_and(regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS is_number,
           bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                    AND TRY_CAST(replace(v, 'T', ' ') AS TIMESTAMP) IS NOT NULL) AS is_time
    FROM field_values WHERE v IS NOT NULL GROUP BY ALL
),
files AS (
    SELECT f.file_name, f.landed_at, n.field, is_integer, is_number, is_time
    FROM (SELECT file_name, min(landed_at) AS landed_at FROM sale_feed_lines GROUP BY file_name) f
    CROSS JOIN (SELECT DISTINCT field FROM field_values) n
    LEFT JOIN fits USING (file_name, field)
),
so_far AS (
    SELECT *, bool_and(is_integer) OVER w AS all_integer, bool_and(is_number) OVER w AS all_number, bool_and(is_time) OVER w AS all_time
    FROM files WINDOW w AS (PARTITION BY field ORDER BY landed_at, file_name)
)
SELECT file_name, field,
       CASE WHEN is_integer THEN 'integer' WHEN is_number THEN 'number' WHEN is_time THEN 'time' WHEN is_time IS NOT NULL THEN 'string' END AS file_type,
       CASE WHEN all_integer THEN 'integer' WHEN all_number THEN 'number' WHEN all_time THEN 'time' WHEN all_time IS NOT NULL THEN 'string' END AS folder_type
FROM so_far
