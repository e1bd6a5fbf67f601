SELECT * EXCLUDE (is_strict) FROM hourly_slices_by_goal_rule WHERE NOT is_strict
