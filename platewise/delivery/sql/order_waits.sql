-- The orders that have lines and a delivery record, with the minutes until pickup if known.
SELECT
    *,
    date_diff('minute', date_trunc('minute', order_time), date_trunc('minute', pickup_ts))
        AS wait_minutes
FROM {{order_summaries}} JOIN {{typed_deliveries}} USING (order_id)
