SELECT campaign_id, bought, count(zone_id) > 0 AS in_input,
       coalesce(max(lifetime_impressions), 0) AS lifetime_impressions, coalesce(max(units), 0) AS units,
       bought + coalesce(max(lifetime_impressions), 0) > coalesce(max(units), 0) * 1.1::DOUBLE AS over_limit
FROM (SELECT campaign_id, coalesce(sum(buy_at_most), 0)::BIGINT AS bought FROM window_plan_rows GROUP BY ALL)
LEFT JOIN open_window_slices USING (campaign_id)
GROUP BY campaign_id, bought
