-- A rank is one more than the number of the customer's member rows on earlier dates.
SELECT *, CASE member WHEN 'Y' THEN 1 + count(*) FILTER (member = 'Y') OVER earlier END AS ranking
FROM {{membership_ledger}}
WINDOW earlier AS (
    PARTITION BY customer_id ORDER BY order_date NULLS LAST
    RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
)
