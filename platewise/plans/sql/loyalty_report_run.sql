SELECT 'customer_spend' AS report, count(*) AS row_count FROM {{customer_spend}}
UNION ALL SELECT 'visit_days', count(*) FROM {{visit_days}}
UNION ALL SELECT 'first_day_items', count(*) FROM {{first_day_items}}
UNION ALL SELECT 'first_pick', count(*) FROM {{first_pick}}
UNION ALL SELECT 'top_products', count(*) FROM {{top_products}}
UNION ALL SELECT 'favourite_products', count(*) FROM {{favourite_products}}
UNION ALL SELECT 'first_member_purchase', count(*) FROM {{first_member_purchase}}
UNION ALL SELECT 'last_premember_purchase', count(*) FROM {{last_premember_purchase}}
UNION ALL SELECT 'premember_totals', count(*) FROM {{premember_totals}}
UNION ALL SELECT 'loyalty_points', count(*) FROM {{loyalty_points}}
UNION ALL SELECT 'promo_points', count(*) FROM {{promo_points}}
UNION ALL SELECT 'membership_ledger', count(*) FROM {{membership_ledger}}
UNION ALL SELECT 'ranked_ledger', count(*) FROM {{ranked_ledger}}
