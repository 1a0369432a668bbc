SELECT runner_id, success_pct FROM {{runner_scorecard}}
