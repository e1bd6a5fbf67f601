SELECT * EXCLUDE (is_strict) FROM hourly_slices_by_goal_rule WHERE is_strict
