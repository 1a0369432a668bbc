WITH RECURSIVE known AS (
    SELECT DISTINCT list_text, topping_id
    FROM {{list_tokens}} JOIN pizza_toppings USING (topping_id)
    WHERE list_text IN (SELECT extras FROM customer_orders)
), subsets (list_text, topping_ids, set_size, last_id) AS (
    SELECT list_text, topping_id::VARCHAR, 1::BIGINT, topping_id FROM known
    UNION ALL
    SELECT list_text, topping_ids || ',' || topping_id, set_size + 1, topping_id
    FROM subsets JOIN known USING (list_text)
    WHERE topping_id > last_id AND set_size < 4
)
SELECT topping_ids, set_size, count(*) AS pizza_count
FROM customer_orders JOIN subsets ON list_text = extras
GROUP BY topping_ids, set_size
HAVING 500 * count(*)
    >= (SELECT count(*) FROM customer_orders SEMI JOIN known ON list_text = extras)
