SELECT zone_id, campaign_id, banner_id, start_time, end_time, buy_at_most,
       states[1] AS start_state, states[2] AS end_state
FROM (
    SELECT *, [CASE WHEN t IS NULL THEN 'missing' WHEN t < 1735689600 THEN 'early'
                    WHEN t >= 1767225600 THEN 'late' ELSE 'ok' END FOR t IN [start_time, end_time]] AS states
    FROM window_plan_rows
)
WHERE states <> ['ok', 'ok']
