WITH booked AS (
    SELECT published_at, zone_id, date_trunc('hour', published_at) AS hour_start,
           coalesce(sum(buy_at_most) FILTER (buy_at_most > 0), 0)::BIGINT AS planned
    FROM (SELECT DISTINCT * FROM plan_archive WHERE zone_id > 0 AND hour = hour(published_at))
    GROUP BY ALL
), counted AS (
    SELECT zone_id, hour_start, max(coalesce(requests, 0)) AS requests FROM zone_requests GROUP BY ALL
)
SELECT booked.*, requests, planned > requests AS overbooked
FROM booked JOIN counted USING (zone_id, hour_start)
