SELECT DISTINCT hour, zone_id, banner_id, weight, country, region, buy_at_most, kpi_type,
       CASE kpi_type WHEN 'CTR' THEN least(0.99, kpi_forecast)
                     WHEN 'Interaction' THEN least(0.99, kpi_forecast / 0.01)
                     ELSE kpi_forecast END AS kpi_score,
       is_programmatic
FROM (
    SELECT slice.*, amount AS buy_at_most
    FROM regular_hourly_slices AS slice
    JOIN drafted_variables USING (zone_id, hour, country, region, campaign_id, banner_id)
    UNION ALL BY NAME
    SELECT * FROM budgeted_default_rows
)
WHERE buy_at_most <> 0
