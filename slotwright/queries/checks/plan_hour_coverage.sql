SELECT hour, count(zone_id) AS plan_rows, count(DISTINCT zone_id) AS zones,
       count(DISTINCT campaign_id) AS campaigns, plan_rows > 0 AS covered
FROM range(24) AS day_hours (hour)
LEFT JOIN plan_rows_with_hours ON hour BETWEEN start_hour AND end_hour
GROUP BY hour
