WITH kept AS (
    SELECT * FROM read_positional_slices
    WHERE layout = 'h23' AND NOT skip_daily_goal
      AND needed_daily_quota IS DISTINCT FROM 0 AND forecast IS DISTINCT FROM 0
), totals AS (
    SELECT campaign_id, coalesce(sum(COLUMNS('^(lifetime|today)_')), 0)::BIGINT
    FROM (SELECT DISTINCT campaign_id, banner_id, COLUMNS('^(lifetime|today)_') FROM kept)
    GROUP BY campaign_id
), classified AS (
    SELECT *,
           CASE WHEN zone_id < 0 OR is_programmatic THEN 'default'
                WHEN zone_id > 0 AND NOT is_programmatic AND hour >= 9 THEN 'regular' END AS slice_class,
           count(DISTINCT banner_id) FILTER (zone_id < 0 OR is_programmatic) OVER (PARTITION BY campaign_id) AS n
    FROM kept
)
SELECT file_name, line_no, slice_class, hour, CASE WHEN is_programmatic THEN -2 ELSE zone_id END AS zone_id,
       country, region, campaign_id, banner_id, forecast, totals.* EXCLUDE (campaign_id),
       greatest(0, coalesce(needed_daily_quota - totals.today_impressions, 0)) AS remaining,
       CASE WHEN kpi_goal = 0 THEN 'PACING' ELSE kpi_type END AS kpi_type,
       CASE WHEN is_programmatic THEN -1
            WHEN slice_class = 'default' THEN floor(remaining * 0.2::DOUBLE)::BIGINT // n END AS buy_at_most
FROM classified JOIN totals USING (campaign_id)
WHERE slice_class IS NOT NULL
