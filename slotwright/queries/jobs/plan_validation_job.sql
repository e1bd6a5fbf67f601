SELECT * EXCLUDE (regular_only) FROM checks_by_zone_rule WHERE NOT regular_only
