-- Every slice line with its fields, their names by layout or header, and its outcome.
WITH layouts AS (
    SELECT ['hour', 'zone_id', 'region', 'country', 'domain'] || booking AS hourly,
           ['hour_window', 'zone_id', 'region', 'country', 'dma', 'start_time', 'end_time'] || booking AS windowed
    FROM (SELECT ['forecast', 'kpi_forecast', 'banner_id', 'campaign_id', 'limitation', 'lifetime_impressions',
                  'today_impressions', 'needed_daily_quota', 'skip_daily_goal', 'weight', 'priority', 'units',
                  'experiment_percentage', 'lifetime_metric_numerator', 'today_metric_numerator', 'kpi_type',
                  'kpi_goal', 'is_programmatic'] AS booking)
), named AS (
    SELECT line.*, header.line_text AS header_text, string_split(line.line_text, chr(9)) AS fields,
           CASE line.layout
               WHEN 'h23' THEN hourly
               WHEN 'w25' THEN windowed
               WHEN 'w24' THEN windowed[1:24]
               WHEN 'w19' THEN windowed[1:8] || windowed[10:20]
               WHEN 'header' THEN [
                   CASE WHEN n = 'kpi_score' THEN 'kpi_forecast' WHEN list_contains(hourly, n) THEN n ELSE '' END
                   FOR n IN string_split(lower(header.line_text), chr(9))]
           END AS field_names
    FROM layouts, slice_lines AS line
    LEFT JOIN slice_lines AS header
        ON header.file_name = line.file_name AND header.line_no = 1
        AND header.layout = 'header' AND header.line_text <> ''
)
SELECT *,
       CASE
           WHEN line_text = '' OR line_text = header_text THEN 'skipped'
           WHEN len(fields) IS DISTINCT FROM len(field_names) THEN 'width'
           WHEN list_bool_or([
               CASE
                   WHEN f[2] = '' OR f[1] IN ('', 'hour_window', 'region', 'country', 'domain', 'dma', 'limitation',
                                              'kpi_type', 'skip_daily_goal', 'is_programmatic') THEN false
                   WHEN f[1] IN ('kpi_forecast', 'kpi_goal') THEN NOT (
                       regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       AND coalesce(isfinite(try_cast(f[2] AS DOUBLE)), false))
                   ELSE NOT regexp_full_match(f[2], '-?[0-9]{1,18}')
               END FOR f IN list_zip(field_names, fields)]) THEN 'number'
           WHEN list_bool_or([coalesce(fields[list_position(field_names, n)], '') = ''
                              FOR n IN ['zone_id', 'banner_id', 'campaign_id']]) THEN 'id'
           ELSE 'good'
       END AS outcome
FROM named
