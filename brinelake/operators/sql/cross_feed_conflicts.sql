-- Sale ids present in both feeds, the latest time in each and the merge winner.
SELECT s.sale_id, s.batch_rows, s.stream_rows, s.batch_sold_at, s.stream_sold_at, u._source AS winner
FROM (SELECT sale_id,
             count(*) FILTER (WHERE _source = 'BATCH_CSV') AS batch_rows,
             count(*) FILTER (WHERE _source = 'STREAMING_KAFKA') AS stream_rows,
             max(sold_at) FILTER (WHERE _source = 'BATCH_CSV') AS batch_sold_at,
             max(sold_at) FILTER (WHERE _source = 'STREAMING_KAFKA') AS stream_sold_at
      FROM silver GROUP BY sale_id) s
JOIN silver_unified u USING (sale_id)
WHERE s.batch_rows > 0 AND s.stream_rows > 0
