SELECT hour, CASE grouping(country, region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'all' END AS geo_level,
       country, region, sum(cell_cap)::BIGINT AS supply, sum(cell_sold)::BIGINT AS sold, supply - sold AS unsold,
       sold / nullif(supply, 0) AS fill_rate
FROM (
    SELECT hour, country, region, cell_cap, least(cell_cap, sum(amount)) AS cell_sold
    FROM drafted_variables GROUP BY zone_id, hour, country, region, cell_cap
)
GROUP BY hour, ROLLUP (country, region)
