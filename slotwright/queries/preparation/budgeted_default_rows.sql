-- Every default row with its own budget.
SELECT * REPLACE (CASE WHEN is_programmatic THEN -2 ELSE zone_id END AS zone_id),
       CASE WHEN is_programmatic THEN -1
            ELSE floor(remaining * 0.2::DOUBLE)::BIGINT // default_banners END AS buy_at_most
FROM (
    SELECT *, count(DISTINCT banner_id) OVER (PARTITION BY campaign_id) AS default_banners
    FROM prepare_hourly_slices WHERE slice_class = 'default'
)
