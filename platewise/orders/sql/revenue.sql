SELECT sum(price)::BIGINT AS revenue FROM {{sold_lines}}
