SELECT count(*) AS order_count FROM {{order_summaries}}
