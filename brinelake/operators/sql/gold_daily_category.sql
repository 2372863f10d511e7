-- Daily sales by UTC day and category over the unified table.
SELECT CAST(sold_at AS DATE) AS sale_date, category, count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(cents) AS DOUBLE) / 100 AS revenue,
       CASE WHEN count(cents) > 0 THEN CAST(sign(sum(cents)) * ((2 * abs(CAST(sum(cents) AS HUGEINT)) + CAST(count(cents) AS HUGEINT) * 1) // (2 * CAST(count(cents) AS HUGEINT) * 1)) AS DOUBLE) / 100 END AS avg_line_total
FROM money GROUP BY ALL
