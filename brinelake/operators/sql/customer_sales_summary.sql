-- Each customer's orders, units, revenue, first and last sale and channels used.
SELECT customer_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(cents) AS DOUBLE) / 100 AS revenue,
       min(sold_at) AS first_sale, max(sold_at) AS last_sale, count(DISTINCT channel) AS channels
FROM money GROUP BY ALL
