WITH reach AS (
    SELECT campaign_id, hour, campaign_cap, sum(cell_cap)::BIGINT AS reachable_supply
    FROM (SELECT DISTINCT campaign_id, campaign_cap, zone_id, hour, country, region, cell_cap FROM decision_variables)
    GROUP BY ALL
), sums AS (
    SELECT campaign_id, hour, sum(remaining)::BIGINT AS hour_cap,
           count(DISTINCT (zone_id, country, region, banner_id)) AS variables
    FROM regular_hourly_slices GROUP BY ALL
)
SELECT sums.*, reachable_supply, least(hour_cap, reachable_supply, campaign_cap) AS effective_cap
FROM sums JOIN reach USING (campaign_id, hour)
