-- Time and price texts a strict refresh cannot read.
SELECT feed, sale_id, field, value FROM (
    SELECT 'batch' AS feed, b.sale_id, 'sold_at' AS field, b.sold_at_text AS value
    FROM batch_sales b
    WHERE b.sale_id IS NOT NULL AND b.price > 0 AND b.sold_at_text IS NOT NULL
      AND NOT coalesce(regexp_full_match(b.sold_at_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                       AND TRY_CAST(replace(b.sold_at_text, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
    UNION ALL
    SELECT 'batch', sale_id, 'price', price_text FROM batch_sales
    WHERE sale_id IS NOT NULL AND price_text IS NOT NULL
      AND NOT regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    UNION ALL
    SELECT 'stream', s.sale_id, 'sold_at', s.sold_at_text FROM stream_sales s
    WHERE s.sale_id IS NOT NULL AND s.price > 0 AND s.sold_at_text IS NOT NULL
      AND NOT coalesce(regexp_full_match(s.sold_at_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?)?')
                       AND TRY_CAST(replace(replace(s.sold_at_text, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL, false))
