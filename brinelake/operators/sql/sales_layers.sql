-- Reference SQL (DuckDB) for the bronze, silver and unified layers, over the raw
-- tables sale_feed_lines and sale_messages. Queries over the layers append a final
-- SELECT to this WITH list.
WITH
-- CSV: split each data line into fields; a quoted field loses its quotes; empty is null.
csv_split AS (
    SELECT file_name, landed_at, line_no,
           regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1) AS f
    FROM sale_feed_lines
    WHERE line_no > 1 AND line <> ''
),
csv_fields AS (
    SELECT file_name, landed_at, line_no,
           list_transform(f, lambda x: CASE WHEN x = '' THEN NULL
                                       WHEN x LIKE '"%"' AND length(x) >= 2 THEN x[2:-2]
                                       ELSE x END) AS f
    FROM csv_split
),
bronze_batch_text AS (
    SELECT file_name, landed_at, line_no,
           f[1] AS sale_id, f[2] AS sold_at, f[3] AS customer_id, f[4] AS product,
           f[5] AS category, f[6] AS price, f[7] AS quantity, f[8] AS channel
    FROM csv_fields
),
batch_sales AS (
    SELECT file_name, landed_at, line_no, sale_id, sold_at AS sold_at_text, customer_id, product, category, channel, price AS price_text,
           CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(price AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trunc(CAST(quantity AS DOUBLE)) AS INTEGER) END AS quantity,
           'BATCH_CSV' AS _source
    FROM bronze_batch_text
),
-- Messages: bytes to text with each invalid UTF-8 sequence replaced by U+FFFD.
msg_hex AS (
    SELECT "partition", "offset", "timestamp", "key", "value", topic,
           regexp_replace(replace(CAST("value" AS VARCHAR), '%', '%25'), '\\x([0-9A-F]{2})', '%\1', 'g') AS h
    FROM sale_messages
),
msg_tokens AS (
    -- Tokens: a whole valid multi-byte sequence, else the longest valid start of one,
    -- else a single byte, else a run of plain text. Python's replacement rule maps each
    -- invalid token to one U+FFFD.
    SELECT *, regexp_extract_all(h,
        '%C[2-9A-F]%[89AB][0-9A-F]|%D[0-9A-F]%[89AB][0-9A-F]'
        || '|%E0%[AB][0-9A-F]%[89AB][0-9A-F]|%E[1-9A-CEF]%[89AB][0-9A-F]%[89AB][0-9A-F]|%ED%[89][0-9A-F]%[89AB][0-9A-F]'
        || '|%F0%[9AB][0-9A-F]%[89AB][0-9A-F]%[89AB][0-9A-F]|%F[1-3]%[89AB][0-9A-F]%[89AB][0-9A-F]%[89AB][0-9A-F]'
        || '|%F4%8[0-9A-F]%[89AB][0-9A-F]%[89AB][0-9A-F]'
        || '|%E0%[AB][0-9A-F]|%E[1-9A-CEF]%[89AB][0-9A-F]|%ED%[89][0-9A-F]'
        || '|%F0%[9AB][0-9A-F](%[89AB][0-9A-F])?|%F[1-3]%[89AB][0-9A-F](%[89AB][0-9A-F])?|%F4%8[0-9A-F](%[89AB][0-9A-F])?'
        || '|%[0-9A-F][0-9A-F]|[^%]+') AS tokens
    FROM msg_hex
),
messages AS (
    SELECT "partition", "offset", "timestamp", "key", "value", topic,
           CASE WHEN "value" IS NOT NULL THEN url_decode(array_to_string(list_transform(tokens, lambda t:
               CASE WHEN t[1] <> '%' OR regexp_full_match(t, '%[0-7][0-9A-F]')
                         OR regexp_full_match(t, '%C[2-9A-F]%[89AB][0-9A-F]|%D[0-9A-F]%[89AB][0-9A-F]'
                             || '|%E0%[AB][0-9A-F]%[89AB][0-9A-F]|%E[1-9A-CEF]%[89AB][0-9A-F]%[89AB][0-9A-F]'
                             || '|%ED%[89][0-9A-F]%[89AB][0-9A-F]|%F0%[9AB][0-9A-F]%[89AB][0-9A-F]%[89AB][0-9A-F]'
                             || '|%F[1-3]%[89AB][0-9A-F]%[89AB][0-9A-F]%[89AB][0-9A-F]|%F4%8[0-9A-F]%[89AB][0-9A-F]%[89AB][0-9A-F]')
                    THEN t ELSE '%EF%BF%BD' END), '')) END AS raw_payload
    FROM msg_tokens
),
sales_messages AS (
    SELECT * FROM messages WHERE topic = 'store-sales'
),
-- One JSON object per message: typed fields, null on another JSON type.
stream_sales AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN ok AND json_type(j, '$.sale_id') = 'VARCHAR' THEN json_extract_string(j, '$.sale_id') END AS sale_id,
           CASE WHEN ok AND json_type(j, '$.sold_at') = 'VARCHAR' THEN json_extract_string(j, '$.sold_at') END AS sold_at_text,
           CASE WHEN ok AND json_type(j, '$.customer_id') = 'VARCHAR' THEN json_extract_string(j, '$.customer_id') END AS customer_id,
           CASE WHEN ok AND json_type(j, '$.product') = 'VARCHAR' THEN json_extract_string(j, '$.product') END AS product,
           CASE WHEN ok AND json_type(j, '$.category') = 'VARCHAR' THEN json_extract_string(j, '$.category') END AS category,
           CASE WHEN ok AND json_type(j, '$.channel') = 'VARCHAR' THEN json_extract_string(j, '$.channel') END AS channel,
           CASE WHEN ok AND json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.price') AS DOUBLE)
                WHEN ok AND json_type(j, '$.price') = 'VARCHAR' AND json_extract_string(j, '$.price') = 'NaN' THEN CAST('NaN' AS DOUBLE)
           END AS price,
           CASE WHEN ok AND json_type(j, '$.quantity') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(j, '$.quantity') AS INTEGER) END AS quantity,
           'STREAMING_KAFKA' AS _source
    FROM (SELECT *, CASE WHEN ok THEN raw_payload END AS j FROM (
              SELECT *, coalesce(json_valid(raw_payload), false)
                        AND json_type(CASE WHEN json_valid(raw_payload) THEN raw_payload END) = 'OBJECT' AS ok
              FROM sales_messages))
),
fields AS (
    SELECT sale_id, sold_at_text, customer_id, product, category, price, quantity, channel, _source, NULL AS ts,
           file_name, landed_at, line_no, NULL AS "partition", NULL AS "offset"
    FROM batch_sales
    UNION ALL
    SELECT sale_id, sold_at_text, customer_id, product, category, price, quantity, channel, _source, "timestamp" AS ts,
           NULL, NULL, NULL, "partition", "offset"
    FROM stream_sales
),
silver AS (
    SELECT ltrim(rtrim(sale_id, ' '), ' ') AS sale_id,
           CASE WHEN (_source = 'BATCH_CSV' AND regexp_full_match(sold_at_text,
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?'))
                  OR (_source = 'STREAMING_KAFKA' AND regexp_full_match(sold_at_text,
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?)?'))
                THEN TRY_CAST(replace(replace(sold_at_text, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS sold_at,
           ltrim(rtrim(customer_id, ' '), ' ') AS customer_id,
           ltrim(rtrim(product, ' '), ' ') AS product,
           upper(ltrim(rtrim(category, ' '), ' ')) AS category,
           price AS unit_price,
           quantity,
           CASE WHEN isnan(price * quantity) THEN price * quantity
                ELSE CAST(round(CAST(CAST(price * quantity AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS line_total,
           upper(ltrim(rtrim(channel, ' '), ' ')) AS channel,
           _source,
           ts AS _kafka_timestamp, file_name, landed_at, line_no, "partition", "offset"
    FROM fields
    WHERE sale_id IS NOT NULL AND price > 0
),
silver_unified AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sale_id
            ORDER BY sold_at DESC NULLS LAST, (_source = 'STREAMING_KAFKA') DESC,
                     customer_id ASC NULLS LAST, product ASC NULLS LAST, category ASC NULLS LAST,
                     unit_price ASC NULLS LAST, quantity ASC NULLS LAST, channel ASC NULLS LAST) AS rn
        FROM silver)
    WHERE rn = 1
),
money AS (
    SELECT *,
           CASE WHEN NOT isnan(line_total) THEN CAST(round(line_total * 100) AS BIGINT) END AS cents,
           CASE WHEN NOT isnan(unit_price) THEN CAST(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38, 12)) * 1000000000000 AS HUGEINT) END AS pico
    FROM silver_unified
)
