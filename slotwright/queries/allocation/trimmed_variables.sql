-- The variables with their place in priority order and their amounts after the first two trims.
WITH ranked AS (
    SELECT *, concat_ws('|', zone_id, hour, country, region) AS cell,
           row_number() OVER (
               ORDER BY kpi_score DESC NULLS LAST, zone_id, hour, country, region, campaign_id, banner_id
           ) AS place
    FROM decision_variables
), in_cells AS (
    SELECT *, greatest(0, least(upper_bound,
        cell_cap + upper_bound - sum(upper_bound) OVER (PARTITION BY cell ORDER BY place)))::BIGINT AS after_cells
    FROM ranked
)
SELECT *, greatest(0, least(after_cells,
    campaign_cap + after_cells - sum(after_cells) OVER (PARTITION BY campaign_id ORDER BY place)))::BIGINT AS amount
FROM in_cells
