-- Records sent more than once: equal key and value bytes at several offsets.
SELECT "key", "value", count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(DISTINCT "partition") AS partitions
FROM sale_messages WHERE topic = 'store-sales' AND "value" IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
