SELECT zone_id, hour, country, region, campaign_id, banner_id, max(remaining) AS upper_bound,
       max(kpi_forecast) FILTER (is_scored) AS kpi_score,
       greatest(0, max(max(forecast)) OVER (PARTITION BY zone_id, hour, country, region)) AS cell_cap,
       max(max(remaining)) OVER (PARTITION BY campaign_id) AS campaign_cap,
       count(*) AS slice_rows
FROM regular_hourly_slices
GROUP BY zone_id, hour, country, region, campaign_id, banner_id
