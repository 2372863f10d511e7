-- Ids with two or more cleaned rows: rows, distinct versions and feeds.
SELECT sale_id, count(*) AS rows,
       count(DISTINCT {'t': sold_at, 'c': customer_id, 'p': product, 'k': category, 'u': unit_price, 'q': quantity, 'h': channel}) AS versions,
       string_agg(DISTINCT _source, ',' ORDER BY _source) AS sources
FROM silver GROUP BY sale_id HAVING count(*) >= 2
