-- Sales by channel and category; the mean unit price is unweighted.
SELECT channel, category, count(*) AS orders,
       CAST(sum(cents) AS DOUBLE) / 100 AS revenue,
       CASE WHEN count(pico) > 0 THEN CAST(sign(sum(pico)) * ((2 * abs(CAST(sum(pico) AS HUGEINT)) + CAST(count(pico) AS HUGEINT) * 10000000000) // (2 * CAST(count(pico) AS HUGEINT) * 10000000000)) AS DOUBLE) / 100 END AS avg_unit_price
FROM money GROUP BY ALL
