-- Hourly slices without nulls; the two goal rules look at the values as given.
SELECT zone_id, campaign_id, banner_id,
       coalesce(COLUMNS('^(hour|forecast|kpi_forecast|kpi_goal|needed_daily_quota|units|weight)$'), 0),
       coalesce(COLUMNS('^(lifetime|today)_'), 0),
       coalesce(COLUMNS('^(country|region|kpi_type)$'), '0'),
       coalesce(COLUMNS('^(skip_daily_goal|is_programmatic)$'), false),
       NOT coalesce(given.needed_daily_quota = 0 AND NOT given.skip_daily_goal, false) AS has_goal,
       given.skip_daily_goal IS FALSE AND given.needed_daily_quota IS DISTINCT FROM 0 AS has_strict_goal
FROM hourly_slices AS given
