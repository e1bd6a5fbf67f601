SELECT zone_id, h AS hour, country, region, campaign_id, banner_id, is_programmatic,
       1741737600 + 3600 * h AS start_time, start_time + 3599 AS end_time, buy_at_most
FROM (SELECT *, unnest(range(9, 24)) AS h FROM default_slice_budgets)
