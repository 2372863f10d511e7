-- The landed messages with each payload parsed into the eight sale fields, uncleaned.
SELECT sale_id, sold_at_text AS sold_at, customer_id, product, category, price, quantity, channel
FROM stream_sales
