, copies AS (
    SELECT sale_id, sold_at, customer_id, product, category, unit_price, quantity, line_total, channel, _source,
           file_name, line_no, "partition", "offset",
           count(*) OVER same AS copies,
           row_number() OVER (same ORDER BY landed_at, _kafka_timestamp, file_name, line_no, "partition", "offset") AS place
    FROM silver
    WINDOW same AS (PARTITION BY sale_id, sold_at, customer_id, product, category, unit_price, quantity, line_total, channel, _source)
)
SELECT u.sale_id, u._source, c.file_name, c.line_no, c."partition", c."offset", c.copies
FROM silver_unified u
JOIN copies c
  ON c.place = 1 AND u.sale_id = c.sale_id AND u._source = c._source
 AND u.sold_at IS NOT DISTINCT FROM c.sold_at AND u.customer_id IS NOT DISTINCT FROM c.customer_id
 AND u.product IS NOT DISTINCT FROM c.product AND u.category IS NOT DISTINCT FROM c.category
 AND u.unit_price IS NOT DISTINCT FROM c.unit_price AND u.quantity IS NOT DISTINCT FROM c.quantity
 AND u.channel IS NOT DISTINCT FROM c.channel
