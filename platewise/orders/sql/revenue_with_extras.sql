SELECT sum(price + has_extras::INT)::BIGINT AS revenue FROM {{sold_lines}}
