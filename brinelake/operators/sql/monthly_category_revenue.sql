-- Orders, units and revenue per UTC month and category.
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, category, count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(cents) AS DOUBLE) / 100 AS revenue
FROM money GROUP BY ALL
