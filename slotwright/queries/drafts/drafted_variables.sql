-- The variables with the amounts that the draft proposes for them.
SELECT variable.*, greatest(0, coalesce(max(buy_at_most), 0)) AS amount
FROM decision_variables AS variable
LEFT JOIN draft_allocations USING (zone_id, hour, country, region, campaign_id, banner_id)
GROUP BY ALL
