SELECT zone_id, hour, count(*) AS cells, sum(supply / (last_hour - first_hour + 1)) AS supply
FROM (
    SELECT zone_id, first_hour, last_hour, greatest(0, coalesce(max(forecast), 0)) AS supply
    FROM open_window_slices WHERE zone_id > 0
    GROUP BY zone_id, first_hour, last_hour, dma, country, region
)
JOIN range(9, 24) AS open_hours (hour) ON hour BETWEEN first_hour AND last_hour
GROUP BY zone_id, hour
