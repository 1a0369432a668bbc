WITH held AS (
    SELECT customer_id, order_date, product_id, count(*) OVER (PARTITION BY product_id) AS visits
    FROM purchases JOIN menu USING (product_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, order_date, product_id
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_visits,
    count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM held)
        / (a.visits * b.visits) AS lift
FROM held AS a JOIN held AS b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.visits, b.visits
