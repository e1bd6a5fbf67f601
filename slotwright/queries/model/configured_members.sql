-- Each variable once per delivery family, with its coefficient and the constraint it counts for.
WITH members AS (
    SELECT concat_ws('|', zone_id, hour, country, region, campaign_id, banner_id) AS variable_key, kpi_score,
           unnest(['zone_hour', 'cell', 'zone_fill', 'pace', 'campaign', 'quota', 'clicks']) AS family,
           unnest([concat_ws('|', zone_id, hour), concat_ws('|', zone_id, hour, country, region), zone_id::VARCHAR,
                   concat_ws('|', campaign_id, hour), campaign_id::VARCHAR, campaign_id::VARCHAR,
                   campaign_id::VARCHAR]) AS key_text
    FROM decision_variables
)
SELECT bounds.*, variable_key, if(family = 'clicks', coalesce(kpi_score, 0), 1) AS coefficient
FROM configured_bounds AS bounds JOIN members USING (family, key_text)
