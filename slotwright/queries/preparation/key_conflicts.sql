WITH campaigns AS (
    SELECT 'campaign' AS scope, campaign_id::VARCHAR AS key_text, count(*) AS slice_rows,
           count(DISTINCT COLUMNS('^(needed_daily_quota|units|skip_daily_goal|kpi_type|kpi_goal|is_programmatic)$'))
    FROM filled_hourly_slices GROUP BY campaign_id
), banners AS (
    SELECT 'banner' AS scope, banner_id::VARCHAR AS key_text, count(*) AS slice_rows,
           count(DISTINCT COLUMNS('^(campaign_id|lifetime_impressions|today_impressions)$'))
    FROM filled_hourly_slices GROUP BY banner_id
), cells AS (
    SELECT 'cell' AS scope, concat_ws('|', zone_id, hour, country, region) AS key_text, count(*) AS slice_rows,
           count(DISTINCT forecast) AS forecast
    FROM filled_hourly_slices WHERE zone_id > 0 GROUP BY zone_id, hour, country, region
)
SELECT scope, key_text, attribute, distinct_values, slice_rows
FROM (SELECT * FROM campaigns UNION ALL BY NAME SELECT * FROM banners UNION ALL BY NAME SELECT * FROM cells)
UNPIVOT (distinct_values FOR attribute IN (COLUMNS(* EXCLUDE (scope, key_text, slice_rows))))
WHERE distinct_values > 1
