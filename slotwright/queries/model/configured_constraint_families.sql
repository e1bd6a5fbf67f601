WITH members AS (
    SELECT unnest(['zone_hour', 'cell', 'campaign', 'zone_fill']) AS family,
           unnest([concat_ws('|', zone_id, hour), concat_ws('|', zone_id, hour, country, region),
                   campaign_id::VARCHAR, zone_id::VARCHAR]) AS key_text,
           unnest([features, '', '', concat_ws('|', hour, features)]) AS extra,
           unnest([forecast, forecast, remaining, forecast]) AS amount
    FROM regular_hourly_slices
)
SELECT family, key_text, CASE family WHEN 'zone_fill' THEN '>=' ELSE '<=' END AS sense,
       sum(amount) / CASE family WHEN 'zone_fill' THEN 5 ELSE 1 END AS bound, sum(copies)::BIGINT AS members
FROM (SELECT *, count(*) AS copies FROM members GROUP BY ALL)
GROUP BY family, key_text
