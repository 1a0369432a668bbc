SELECT
    count(*) AS order_count,
    CASE WHEN count(DISTINCT pizza_count) > 1
        THEN regr_slope(wait_minutes, pizza_count) END AS slope,
    CASE WHEN count(DISTINCT pizza_count) > 1
        THEN regr_intercept(wait_minutes, pizza_count) END AS intercept,
    CASE WHEN count(DISTINCT pizza_count) > 1 AND count(DISTINCT wait_minutes) > 1
        THEN corr(wait_minutes, pizza_count) END AS correlation
FROM {{order_waits}}
WHERE wait_minutes IS NOT NULL
