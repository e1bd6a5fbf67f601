WITH scored AS (
    SELECT 'fill' AS family, concat_ws('|', zone_id, hour) AS key_text, fill_target AS target, penalty,
           sum(amount)::BIGINT AS achieved
    FROM zone_hour_caps_and_targets JOIN drafted_variables USING (zone_id, hour)
    WHERE target_active GROUP BY ALL
    UNION ALL
    SELECT 'pacing', campaign_id::VARCHAR, pacing_target, penalty, sum(amount)::BIGINT
    FROM campaign_caps_and_targets JOIN drafted_variables USING (campaign_id)
    WHERE target_active GROUP BY ALL
)
SELECT family, key_text, target, achieved, greatest(0, target - achieved) AS shortfall, shortfall * penalty AS cost
FROM scored
