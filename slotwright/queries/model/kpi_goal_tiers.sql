WITH tiers AS (
    SELECT campaign_id, unnest([1, 2, 3])::BIGINT AS tier, unnest([trunc(g / 3), trunc(g * 2 / 3), g]) AS tier_goal,
           unnest([g / 3, g * 2 / 3, g]) AS untruncated_goal, kpi_penalty AS penalty
    FROM penalty_weights,
         (SELECT campaign_id, max(kpi_goal) AS g FROM regular_hourly_slices WHERE is_scored GROUP BY ALL)
)
SELECT tiers.*, count(kpi_score) AS scored_variables, count(*) FILTER (kpi_score >= tier_goal) AS meeting_variables
FROM tiers JOIN decision_variables USING (campaign_id)
GROUP BY ALL
