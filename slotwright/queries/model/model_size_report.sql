WITH sizes AS (
    SELECT 'variable' AS family, 1 AS members FROM decision_variables
    UNION ALL SELECT 'cell', count(*) FROM decision_variables GROUP BY zone_id, hour, country, region
    UNION ALL SELECT 'zone_hour', count(*) FROM decision_variables GROUP BY zone_id, hour
    UNION ALL SELECT 'campaign', count(*) FROM decision_variables GROUP BY campaign_id
    UNION ALL SELECT 'campaign_hour', count(*) FROM decision_variables GROUP BY campaign_id, hour
    UNION ALL SELECT 'kpi_tier', scored_variables FROM kpi_goal_tiers
)
SELECT family, count(members) AS constraint_count, coalesce(sum(members), 0)::BIGINT AS total_members,
       coalesce(max(members), 0) AS max_members, count(*) FILTER (members = 1) AS single_member
FROM (SELECT unnest(['variable', 'cell', 'zone_hour', 'campaign', 'campaign_hour', 'kpi_tier']) AS family)
LEFT JOIN sizes USING (family)
GROUP BY family
