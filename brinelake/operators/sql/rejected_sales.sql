-- Rows the silver rule drops, with the id and price as read and the reason.
SELECT feed, sale_id, price, reason FROM (
    SELECT feed, sale_id, price, CASE WHEN sale_id IS NULL THEN 'missing_id' WHEN price IS NULL THEN 'missing_price'
                WHEN NOT price > 0 THEN 'price_not_positive' ELSE 'kept' END AS reason
    FROM (SELECT 'batch' AS feed, sale_id, price, sold_at_text FROM batch_sales
     UNION ALL SELECT 'stream' AS feed, sale_id, price, sold_at_text FROM stream_sales))
WHERE reason <> 'kept'
