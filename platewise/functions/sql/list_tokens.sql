-- Every distinct list text of the tables, with one row per token and the token's id if it is one.
WITH lists AS (
    SELECT exclusions AS list_text FROM customer_orders
    UNION SELECT extras FROM customer_orders
    UNION SELECT toppings FROM pizza_recipes
), tokens AS (
    SELECT
        list_text,
        generate_subscripts(string_split(list_text, ','), 1) AS token_index,
        trim(unnest(string_split(list_text, ',')), ' ') AS token
    FROM lists
    WHERE list_text NOT IN ('', 'null')
)
SELECT
    *,
    CASE WHEN regexp_full_match(token, '[0-9]{1,18}')
        THEN try_cast(token AS BIGINT) END AS topping_id
FROM tokens
