-- Sales-topic records whose body is not a usable JSON sale.
SELECT "partition", "offset", "timestamp", raw_payload, reason FROM (
    SELECT *, CASE WHEN "value" IS NULL THEN 'null_value'
                   WHEN NOT ok THEN 'not_json_object'
                   WHEN json_type(j, '$.sale_id') IS DISTINCT FROM 'VARCHAR' THEN 'no_sale_id' END AS reason
    FROM (SELECT *, CASE WHEN ok THEN raw_payload END AS j FROM (
              SELECT *, coalesce(json_valid(raw_payload), false)
                        AND json_type(CASE WHEN json_valid(raw_payload) THEN raw_payload END) = 'OBJECT' AS ok
              FROM sales_messages)))
WHERE reason IS NOT NULL
