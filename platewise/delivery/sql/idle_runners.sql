SELECT runner_id FROM runners ANTI JOIN runner_orders USING (runner_id)
