-- Orders and revenue per UTC day and channel.
SELECT CAST(sold_at AS DATE) AS sale_date, channel, count(*) AS orders, CAST(sum(cents) AS DOUBLE) / 100 AS revenue
FROM money GROUP BY ALL
