-- Revenue per channel, summed exactly over the channel mart's categories.
SELECT channel, CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM (SELECT channel, category, CAST(sum(cents) AS DOUBLE) / 100 AS revenue FROM money GROUP BY ALL)
GROUP BY channel
