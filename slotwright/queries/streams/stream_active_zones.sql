SELECT zone_id, hour_start::DATE AS request_date, sum(counted)::BIGINT AS requests, count(*) AS reported_hours,
       count(*) FILTER (counted > 0) AS active_hours, max(hour_start) FILTER (counted > 0) AS last_active
FROM (SELECT zone_id, hour_start, max(coalesce(requests, 0)) AS counted FROM zone_requests GROUP BY ALL)
GROUP BY ALL
