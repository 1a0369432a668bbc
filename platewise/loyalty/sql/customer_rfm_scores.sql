SELECT
    customer_id,
    last_visit,
    visit_count,
    dollars::DOUBLE AS spend,
    1 + 5 * (rank() OVER (ORDER BY last_visit) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY visit_count) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY dollars) - 1) // count(*) OVER () AS spend_score
FROM (
    SELECT
        customer_id,
        max(order_date) AS last_visit,
        count(DISTINCT order_date) AS visit_count,
        coalesce(sum(price), 0) AS dollars
    FROM purchases JOIN menu USING (product_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
