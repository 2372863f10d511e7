-- Per UTC day of the merged sale: ids reported by both feeds, agreeing and conflicting.
SELECT CAST(u.sold_at AS DATE) AS sale_date, count(*) AS overlapping_ids,
       count(*) FILTER (WHERE o.versions = 1) AS agreeing_ids,
       count(*) FILTER (WHERE o.versions > 1) AS conflicting_ids
FROM (SELECT sale_id,
             count(DISTINCT {'t': sold_at, 'c': customer_id, 'p': product, 'k': category,
                             'u': unit_price, 'q': quantity, 'h': channel}) AS versions
      FROM silver GROUP BY sale_id
      HAVING count(*) FILTER (WHERE _source = 'BATCH_CSV') > 0
         AND count(*) FILTER (WHERE _source = 'STREAMING_KAFKA') > 0) o
JOIN silver_unified u USING (sale_id)
GROUP BY ALL
