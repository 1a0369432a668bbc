SELECT customer_id, sum(metres) / 1000 / count(metres) AS avg_distance_km
FROM {{order_waits}}
WHERE distance <> 'null'
GROUP BY ALL
