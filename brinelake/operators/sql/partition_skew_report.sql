-- Per sales-topic partition: records, null keys, distinct keys, the hottest key, offsets.
SELECT p."partition", p.records, p.null_keys, p.distinct_keys, decode(t."key") AS top_key, t.n AS top_key_records,
       p.min_offset, p.max_offset
FROM (SELECT "partition", count(*) AS records, count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
             count(DISTINCT "key") AS distinct_keys, min("offset") AS min_offset, max("offset") AS max_offset
      FROM sale_messages WHERE topic = 'store-sales' GROUP BY "partition") p
LEFT JOIN (SELECT "partition", "key", n FROM (
               SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY n DESC, "key") AS r
               FROM (SELECT "partition", "key", count(*) AS n
                     FROM sale_messages WHERE topic = 'store-sales' AND "key" IS NOT NULL
                     GROUP BY "partition", "key"))
           WHERE r = 1) t USING ("partition")
