-- The daily mart when the topic is empty: the batch feed alone.
SELECT CAST(sold_at AS DATE) AS sale_date, category, count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(cents) AS DOUBLE) / 100 AS revenue,
       CASE WHEN count(cents) > 0 THEN CAST(sign(sum(cents)) * ((2 * abs(CAST(sum(cents) AS HUGEINT)) + CAST(count(cents) AS HUGEINT) * 1) // (2 * CAST(count(cents) AS HUGEINT) * 1)) AS DOUBLE) / 100 END AS avg_line_total
FROM (SELECT *, CASE WHEN NOT isnan(line_total) THEN CAST(round(line_total * 100) AS BIGINT) END AS cents
      FROM (SELECT * EXCLUDE (rn) FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY sale_id
                    ORDER BY sold_at DESC NULLS LAST, customer_id ASC NULLS LAST, product ASC NULLS LAST,
                             category ASC NULLS LAST, unit_price ASC NULLS LAST, quantity ASC NULLS LAST,
                             channel ASC NULLS LAST) AS rn
                FROM silver WHERE _source = 'BATCH_CSV')
            WHERE rn = 1))
GROUP BY ALL
