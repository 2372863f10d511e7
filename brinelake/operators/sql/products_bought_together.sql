, owned AS (SELECT DISTINCT customer_id, product FROM silver_unified WHERE customer_id IS NOT NULL AND product IS NOT NULL),
buyers AS (SELECT product, count(*) AS n FROM owned GROUP BY product),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers
    FROM owned a JOIN owned b ON a.customer_id = b.customer_id AND a.product < b.product
    GROUP BY ALL
)
SELECT product_a, product_b, customers,
       customers::DOUBLE * (SELECT count(DISTINCT customer_id) FROM owned) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN buyers a ON a.product = product_a JOIN buyers b ON b.product = product_b
