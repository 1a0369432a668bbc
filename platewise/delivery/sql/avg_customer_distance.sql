SELECT customer_id, sum(metres) / 1000 / count(metres) AS avg_distance_km
FROM {{assigned_lines}}
WHERE has_distance
GROUP BY ALL
