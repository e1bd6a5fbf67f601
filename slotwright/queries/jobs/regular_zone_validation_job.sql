SELECT * EXCLUDE (regular_only) FROM checks_by_zone_rule WHERE regular_only
