WITH totals AS (
    SELECT 'variable' AS family, concat_ws('|', zone_id, hour, country, region, campaign_id, banner_id) AS key_text,
           upper_bound AS cap, amount AS bought
    FROM drafted_variables
    UNION ALL
    SELECT 'cell', concat_ws('|', zone_id, hour, country, region), cell_cap, sum(amount)
    FROM drafted_variables GROUP BY ALL
    UNION ALL
    SELECT 'zone_hour', concat_ws('|', zone_id, hour), cap, sum(amount)
    FROM drafted_variables JOIN zone_hour_caps_and_targets USING (zone_id, hour) GROUP BY ALL
    UNION ALL
    SELECT 'campaign', campaign_id::VARCHAR, campaign_cap, sum(amount) FROM drafted_variables GROUP BY ALL
    UNION ALL
    SELECT 'campaign_hour', concat_ws('|', campaign_id, hour), hour_cap, sum(amount)
    FROM drafted_variables JOIN campaign_hour_caps USING (campaign_id, hour) GROUP BY ALL
    UNION ALL
    SELECT 'unknown', concat_ws('|', zone_id, hour, country, region, campaign_id, banner_id), 0, max(buy_at_most)
    FROM draft_allocations
    ANTI JOIN decision_variables USING (zone_id, hour, country, region, campaign_id, banner_id)
    GROUP BY ALL
)
SELECT family, key_text, cap, bought::BIGINT AS bought, (bought - cap)::BIGINT AS excess
FROM totals
WHERE bought > cap
