-- Rows of every table per source feed; gold tables have no source column.
SELECT 'bronze_batch' AS table_name, 'BATCH_CSV' AS source, count(*) AS rows FROM batch_sales
UNION ALL SELECT 'bronze_stream', 'STREAMING_KAFKA', count(*) FROM sales_messages
UNION ALL SELECT 'silver_batch', 'BATCH_CSV', count(*) FROM silver WHERE _source = 'BATCH_CSV'
UNION ALL SELECT 'silver_stream', 'STREAMING_KAFKA', count(*) FROM silver WHERE _source = 'STREAMING_KAFKA'
UNION ALL SELECT 'silver_unified', _source, count(*) FROM silver_unified GROUP BY _source
UNION ALL SELECT 'gold_daily_category', NULL, count(*) FROM (SELECT DISTINCT CAST(sold_at AS DATE), category FROM silver_unified)
UNION ALL SELECT 'gold_channel_category', NULL, count(*) FROM (SELECT DISTINCT channel, category FROM silver_unified)
