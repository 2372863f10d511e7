-- Row counts after a full refresh: equal to a first-time refresh over all input.
SELECT 'bronze_batch' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM batch_sales) AS rows
    UNION ALL SELECT 'bronze_stream', 'bronze', (SELECT count(*) FROM sales_messages)
    UNION ALL SELECT 'silver_batch', 'silver', (SELECT count(*) FROM silver WHERE _source = 'BATCH_CSV')
    UNION ALL SELECT 'silver_stream', 'silver', (SELECT count(*) FROM silver WHERE _source = 'STREAMING_KAFKA')
    UNION ALL SELECT 'silver_unified', 'silver', (SELECT count(*) FROM silver_unified)
    UNION ALL SELECT 'gold_daily_category', 'gold', (SELECT count(*) FROM (SELECT DISTINCT CAST(sold_at AS DATE), category FROM silver_unified))
    UNION ALL SELECT 'gold_channel_category', 'gold', (SELECT count(*) FROM (SELECT DISTINCT channel, category FROM silver_unified))
