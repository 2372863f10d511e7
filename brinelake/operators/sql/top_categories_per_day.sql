-- The three categories with the highest revenue on each day.
SELECT sale_date, CAST(rank AS INTEGER) AS rank, category, revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_date ORDER BY revenue DESC, category ASC NULLS LAST) AS rank
    FROM (SELECT CAST(sold_at AS DATE) AS sale_date, category, CAST(sum(cents) AS DOUBLE) / 100 AS revenue FROM money GROUP BY ALL)
    WHERE sale_date IS NOT NULL AND revenue IS NOT NULL)
WHERE rank <= 3
