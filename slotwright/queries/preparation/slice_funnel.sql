WITH staged AS (
    SELECT campaign_id, zone_id, unnest([
        'read',
        CASE WHEN has_goal THEN 'goal' END,
        CASE WHEN has_strict_goal THEN 'goal_strict' END,
        CASE WHEN has_goal AND forecast <> 0 THEN 'forecast' END,
        CASE WHEN has_goal AND forecast <> 0 AND is_programmatic THEN 'programmatic' END,
        CASE WHEN NOT has_goal OR forecast = 0 THEN NULL
             WHEN zone_id < 0 OR is_programmatic THEN 'default'
             WHEN hour < 9 THEN 'past_hour'
             WHEN zone_id = 0 THEN 'no_zone'
             ELSE 'regular' END]) AS stage
    FROM filled_hourly_slices
)
SELECT stage, count(zone_id) AS row_count, count(DISTINCT campaign_id) AS campaigns, count(DISTINCT zone_id) AS zones
FROM (SELECT unnest(['read', 'goal', 'goal_strict', 'forecast', 'default', 'past_hour', 'no_zone', 'regular',
                     'programmatic']) AS stage)
LEFT JOIN staged USING (stage)
GROUP BY stage
