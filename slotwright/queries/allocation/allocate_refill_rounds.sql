WITH RECURSIVE refilled AS (
    SELECT *, amount AS first_amount, 0 AS refills FROM trimmed_variables
    UNION ALL
    SELECT * EXCLUDE (cell_room, campaign_room, proposal, kept) REPLACE (
        amount + greatest(0, least(kept,
            cell_room + kept - sum(kept) OVER (PARTITION BY cell ORDER BY place)))::BIGINT AS amount,
        refills + 1 AS refills
    )
    FROM (
        SELECT *, greatest(0, least(proposal,
            campaign_room + proposal - sum(proposal) OVER (PARTITION BY campaign_id ORDER BY place))) AS kept
        FROM (
            SELECT *, least(upper_bound - amount, cell_room, campaign_room) AS proposal
            FROM (
                SELECT *, cell_cap - sum(amount) OVER (PARTITION BY cell) AS cell_room,
                       campaign_cap - sum(amount) OVER (PARTITION BY campaign_id) AS campaign_room
                FROM refilled WHERE refills < 2
            )
        )
    )
)
SELECT zone_id, hour, country, region, campaign_id, banner_id, first_amount, amount AS buy_at_most
FROM refilled
WHERE refills = 2
