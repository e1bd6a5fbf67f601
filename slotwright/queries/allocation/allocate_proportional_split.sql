WITH in_cells AS (
    SELECT *, CASE WHEN s <= cell_cap THEN upper_bound ELSE upper_bound::HUGEINT * cell_cap // s END AS cell_share
    FROM (SELECT *, sum(upper_bound) OVER (PARTITION BY zone_id, hour, country, region) AS s FROM decision_variables)
)
SELECT zone_id, hour, country, region, campaign_id, banner_id, cell_share::BIGINT AS cell_share,
       (CASE WHEN t <= campaign_cap THEN cell_share ELSE cell_share * campaign_cap // t END)::BIGINT AS buy_at_most
FROM (SELECT *, sum(cell_share) OVER (PARTITION BY campaign_id) AS t FROM in_cells)
