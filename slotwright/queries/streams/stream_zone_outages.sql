WITH active AS (
    SELECT zone_id, hour_start, lead(hour_start) OVER (PARTITION BY zone_id ORDER BY hour_start) AS next_active,
           (SELECT max(hour_start) + INTERVAL 1 HOUR FROM zone_requests) AS feed_end
    FROM (SELECT DISTINCT zone_id, hour_start FROM zone_requests WHERE requests > 0)
)
SELECT zone_id, hour_start + INTERVAL 1 HOUR AS outage_start, coalesce(next_active, feed_end) AS outage_end,
       date_diff('hour', outage_start, outage_end) AS silent_hours, next_active IS NULL AS ongoing
FROM active
WHERE silent_hours >= 3
