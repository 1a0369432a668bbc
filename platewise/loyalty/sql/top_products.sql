SELECT product_name, count(*) AS purchase_count
FROM purchases JOIN menu USING (product_id)
GROUP BY product_name
QUALIFY count(*) = max(count(*)) OVER ()
