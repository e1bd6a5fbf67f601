SELECT zone_id, first_hour, last_hour, dma, country, region, concat_ws('|', dma, country, region) AS features,
       campaign_id, banner_id, start_time, end_time,
       CASE WHEN first_hour > 9 THEN coalesce(forecast, 0)
            ELSE round(coalesce(forecast, 0) * ((last_hour - 8) / (last_hour - first_hour + 1)))::BIGINT
       END AS forecast,
       kpi_forecast, lifetime_impressions, lifetime_metric_numerator, needed_daily_quota, units, weight,
       floor(1.1::DOUBLE * greatest(0, coalesce(
           CASE WHEN skip_daily_goal IS FALSE THEN needed_daily_quota - today_impressions
                ELSE units - lifetime_impressions END, 0)))::BIGINT AS remaining,
       CASE WHEN kpi_goal = 0 THEN 'PACING' ELSE kpi_type END AS kpi_type, kpi_goal
FROM open_window_slices
WHERE NOT coalesce(needed_daily_quota = 0 AND NOT skip_daily_goal, false)
