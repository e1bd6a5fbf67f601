SELECT zone_id, hour, country, region, campaign_id, banner_id, is_programmatic, default_banners,
       max(buy_at_most) AS buy_at_most
FROM budgeted_default_rows
GROUP BY ALL
