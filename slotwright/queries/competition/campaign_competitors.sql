WITH seats AS (
    SELECT DISTINCT zone_id, hour, country, region, campaign_id, cell_cap
    FROM decision_variables WHERE upper_bound > 0 AND cell_cap > 0
), pairs AS (
    SELECT own.campaign_id, other.campaign_id AS rival_id, count(*) AS shared_cells,
           sum(own.cell_cap)::BIGINT AS shared_supply
    FROM seats AS own JOIN seats AS other USING (zone_id, hour, country, region)
    WHERE own.campaign_id <> other.campaign_id
    GROUP BY ALL
)
SELECT campaign_id,
       row_number() OVER (PARTITION BY campaign_id ORDER BY shared_supply DESC, rival_id) AS rival_rank,
       rival_id, shared_cells, shared_supply
FROM pairs
QUALIFY rival_rank <= 5
