SELECT max(full_minutes) - min(full_minutes) AS spread_minutes FROM {{typed_deliveries}}
