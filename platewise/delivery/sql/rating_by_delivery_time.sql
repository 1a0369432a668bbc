SELECT
    full_minutes // 10 * 10 AS band_minutes,
    count(*) AS rated_orders,
    avg(rating) AS avg_rating,
    count(*) FILTER (rating <= 2) AS low_ratings
FROM {{rated_orders}}
WHERE full_minutes IS NOT NULL
GROUP BY ALL
