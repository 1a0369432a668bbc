SELECT *, rank() OVER (PARTITION BY order_month, member ORDER BY item_count DESC) AS ranking
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        member,
        product_name,
        count(*) AS item_count
    FROM {{membership_ledger}}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
