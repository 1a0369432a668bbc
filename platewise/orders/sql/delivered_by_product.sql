SELECT pizza_name, count(*) AS delivered_count
FROM {{assigned_lines}} JOIN pizza_names USING (pizza_id)
WHERE has_duration
GROUP BY pizza_id, pizza_name
