-- Each picked-up order's latest submission that is on the scale, with its delivery record.
SELECT DISTINCT ON (order_id) *
FROM runner_ratings JOIN {{typed_deliveries}} USING (order_id)
WHERE rating BETWEEN 1 AND 5 AND pickup_time <> 'null'
ORDER BY order_id, rated_at DESC NULLS LAST, rating_id DESC
