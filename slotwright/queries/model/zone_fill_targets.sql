SELECT zone_id, sum(forecast)::BIGINT AS zone_forecast, zone_forecast / 5 AS fill_target,
       fill_target * 0.2 AS penalty
FROM (SELECT DISTINCT zone_id, hour, country, region, forecast FROM filled_hourly_slices WHERE zone_id > 0)
GROUP BY zone_id
HAVING zone_forecast > 100
