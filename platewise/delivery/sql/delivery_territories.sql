WITH RECURSIVE links AS (
    SELECT runner_id, customer_id
    FROM customer_orders JOIN runner_orders USING (order_id)
    WHERE runner_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY runner_id, customer_id
    HAVING count(DISTINCT order_id) >= 2
), colleagues AS (
    SELECT DISTINCT a.runner_id, b.runner_id AS colleague_id
    FROM links AS a JOIN links AS b USING (customer_id)
), reached (runner_id, origin_id) AS (
    SELECT runner_id, runner_id FROM links
    UNION
    SELECT colleague_id, origin_id
    FROM reached JOIN colleagues USING (runner_id)
    WHERE origin_id < colleague_id
), territories AS (
    SELECT runner_id, min(origin_id) AS territory_id FROM reached GROUP BY runner_id
)
SELECT 'runner' AS party, runner_id AS party_id, territory_id FROM territories
UNION
SELECT 'customer', customer_id, territory_id FROM links JOIN territories USING (runner_id)
