SELECT zone_id, hour, country, region, greatest(0, max(forecast)) AS cell_cap,
       count(DISTINCT forecast) AS forecast_values, count(DISTINCT (campaign_id, banner_id)) AS variables,
       count(DISTINCT campaign_id) AS campaigns,
       count(DISTINCT campaign_id) FILTER (remaining > 0) AS hungry_campaigns
FROM regular_hourly_slices
GROUP BY ALL
