-- Per broker day: records, late records, the largest delay and the earliest sale time.
SELECT CAST(timezone('UTC', _kafka_timestamp) AS DATE) AS broker_date, count(*) AS records,
       count(*) FILTER (WHERE delay > 3600) AS late, max(delay) AS max_delay_seconds, min(sold_at) AS earliest_sold_at
FROM (SELECT *, CAST(floor((epoch_us(_kafka_timestamp) - epoch_us(sold_at)) / 1000000.0) AS BIGINT) AS delay
      FROM silver WHERE _source = 'STREAMING_KAFKA' AND sold_at IS NOT NULL)
GROUP BY ALL
