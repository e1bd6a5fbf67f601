WITH kept AS (
    SELECT * FROM filled_hourly_slices WHERE has_goal AND forecast <> 0
), counter_sets AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id, banner_id) AS siblings
    FROM (SELECT DISTINCT campaign_id, banner_id, COLUMNS('^(lifetime|today)_') FROM kept)
), totals AS (
    SELECT campaign_id, count(DISTINCT banner_id) AS banners,
           count(DISTINCT banner_id) FILTER (siblings > 1) AS conflicting_banners,
           sum(COLUMNS('^(lifetime|today)_'))::BIGINT
    FROM counter_sets GROUP BY campaign_id
)
SELECT totals.*,
       max(greatest(0, CASE WHEN skip_daily_goal THEN units - totals.lifetime_impressions
                            ELSE needed_daily_quota - totals.today_impressions END)) AS remaining
FROM totals JOIN kept USING (campaign_id)
GROUP BY ALL
