SELECT sum(price + extra_count)::BIGINT AS revenue FROM {{sold_lines}}
