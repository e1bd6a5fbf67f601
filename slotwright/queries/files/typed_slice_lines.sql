-- The good slice lines with typed columns.
SELECT file_name, line_no, layout,
       v['hour']::BIGINT AS hour, v['hour_window'] AS hour_window, v['zone_id']::BIGINT AS zone_id,
       v['region'] AS region, v['country'] AS country, v['domain'] AS domain, v['dma'] AS dma,
       v['start_time']::BIGINT AS start_time, v['end_time']::BIGINT AS end_time,
       v['forecast']::BIGINT AS forecast, v['kpi_forecast']::DOUBLE AS kpi_forecast,
       v['banner_id']::BIGINT AS banner_id, v['campaign_id']::BIGINT AS campaign_id,
       v['limitation'] AS limitation,
       v['lifetime_impressions']::BIGINT AS lifetime_impressions,
       v['today_impressions']::BIGINT AS today_impressions,
       v['lifetime_metric_numerator']::BIGINT AS lifetime_metric_numerator,
       v['today_metric_numerator']::BIGINT AS today_metric_numerator,
       v['needed_daily_quota']::BIGINT AS needed_daily_quota,
       lower(v['skip_daily_goal']) IN ('true', '1') AS skip_daily_goal,
       v['weight']::BIGINT AS weight, v['priority']::BIGINT AS priority, v['units']::BIGINT AS units,
       v['experiment_percentage']::BIGINT AS experiment_percentage,
       v['kpi_type'] AS kpi_type, v['kpi_goal']::DOUBLE AS kpi_goal,
       lower(v['is_programmatic']) IN ('true', '1') AS is_programmatic
FROM (
    SELECT *, map_from_entries([(n, nullif(fields[list_position(field_names, n)], ''))
                                FOR n IN list_distinct(field_names)]) AS v
    FROM named_slice_lines WHERE outcome = 'good'
)
