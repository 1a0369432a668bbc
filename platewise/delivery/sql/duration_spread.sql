SELECT max(two_digit_minutes) - min(two_digit_minutes) AS spread_minutes FROM {{typed_deliveries}}
