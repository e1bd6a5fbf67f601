SELECT campaign_id, campaign_cap, count(*) AS cells, sum(cell_cap)::BIGINT AS reachable_supply,
       coalesce(sum(cell_cap) FILTER (crowd = 1), 0)::BIGINT AS exclusive_supply,
       sum(cell_cap / crowd) AS fair_supply,
       CASE WHEN reachable_supply < campaign_cap THEN 'short'
            WHEN exclusive_supply >= campaign_cap THEN 'safe' ELSE 'contested' END AS outlook
FROM (
    SELECT campaign_id, campaign_cap, cell_cap, count(*) OVER (PARTITION BY zone_id, hour, country, region) AS crowd
    FROM decision_variables WHERE upper_bound > 0
    GROUP BY zone_id, hour, country, region, campaign_id, campaign_cap, cell_cap
)
GROUP BY campaign_id, campaign_cap
