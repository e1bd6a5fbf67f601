WITH cells AS (
    SELECT zone_id, first_hour, last_hour, dma, country, region, greatest(0, max(forecast)) AS supply
    FROM prepare_window_slices GROUP BY ALL
), quotas AS (
    SELECT campaign_id, max(coalesce(needed_daily_quota, 0)) AS quota FROM prepare_window_slices GROUP BY ALL
), goals AS (
    SELECT campaign_id, max(coalesce(kpi_goal, 0)) AS g, max(max(coalesce(needed_daily_quota, 0))) OVER () AS m
    FROM prepare_window_slices WHERE kpi_type = 'CTR' GROUP BY campaign_id
)
SELECT 'fill' AS family, concat_ws('|', zone_id, first_hour, last_hour) AS key_text,
       ceil(sum(supply) / 2) AS target, 1::BIGINT AS penalty
FROM cells GROUP BY zone_id, first_hour, last_hour
UNION ALL
SELECT 'pacing', campaign_id::VARCHAR, quota, max(quota) OVER () FROM quotas
UNION ALL
SELECT unnest(['ctr_1', 'ctr_2', 'ctr_3']), campaign_id::VARCHAR, unnest([trunc(g / 3), trunc(g * 2 / 3), g]),
       trunc(trunc(m * 0.5::DOUBLE) / 3)::BIGINT
FROM goals
