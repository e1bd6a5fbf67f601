WITH kept AS (
    SELECT campaign_id, run_ts, banner_id, coalesce(skip_daily_goal, false) AS by_units,
           coalesce(COLUMNS('^(lifetime_|today_|units|needed_daily_quota)'), 0)
    FROM slice_runs AS given
    WHERE NOT coalesce(given.needed_daily_quota = 0 AND NOT skip_daily_goal, false) AND forecast <> 0
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY campaign_id)
), totals AS (
    SELECT campaign_id, run_ts, count(DISTINCT banner_id) AS banners, sum(COLUMNS('^(lifetime|today)_'))::BIGINT
    FROM (SELECT DISTINCT campaign_id, run_ts, banner_id, COLUMNS('^(lifetime|today)_') FROM kept)
    GROUP BY campaign_id, run_ts
)
SELECT totals.*,
       max(greatest(0, CASE WHEN by_units THEN units - totals.lifetime_impressions
                            ELSE needed_daily_quota - totals.today_impressions END)) AS remaining
FROM totals JOIN kept USING (campaign_id)
GROUP BY ALL
