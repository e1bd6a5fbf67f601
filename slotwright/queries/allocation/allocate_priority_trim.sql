SELECT zone_id, hour, country, region, campaign_id, banner_id, after_cells, amount AS buy_at_most
FROM trimmed_variables
