-- The prepared hourly slices, once under the usual and once under the strict goal rule.
WITH kept AS (
    SELECT *, false AS is_strict FROM filled_hourly_slices WHERE has_goal AND forecast <> 0
    UNION ALL
    SELECT *, true FROM filled_hourly_slices WHERE has_strict_goal AND forecast <> 0
), totals AS (
    SELECT is_strict, campaign_id, sum(COLUMNS('^(lifetime|today)_'))::BIGINT
    FROM (SELECT DISTINCT is_strict, campaign_id, banner_id, COLUMNS('^(lifetime|today)_') FROM kept)
    GROUP BY is_strict, campaign_id
)
SELECT is_strict,
       CASE WHEN zone_id < 0 OR is_programmatic THEN 'default' ELSE 'regular' END AS slice_class,
       zone_id, CASE slice_class WHEN 'default' THEN -1 ELSE hour END AS hour, country, region,
       country || '|' || region AS features, campaign_id, banner_id, forecast, kpi_forecast,
       totals.* EXCLUDE (is_strict, campaign_id), needed_daily_quota, skip_daily_goal, units, weight,
       greatest(0, CASE WHEN skip_daily_goal THEN units - totals.lifetime_impressions
                        ELSE needed_daily_quota - totals.today_impressions END) AS remaining,
       CASE WHEN kpi_type IN ('-1', '0') THEN 'Pacing' ELSE kpi_type END AS kpi_type, kpi_goal, is_programmatic
FROM kept JOIN totals USING (is_strict, campaign_id)
WHERE zone_id < 0 OR is_programmatic OR (zone_id > 0 AND kept.hour >= 9)
