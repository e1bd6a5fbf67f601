WITH figures AS (
    SELECT (SELECT coalesce(sum(amount), 0)::BIGINT FROM drafted_variables) AS bought,
           (SELECT coalesce(sum(cost), 0) FROM target_shortfalls WHERE family = 'fill') AS fill_cost,
           (SELECT coalesce(sum(cost), 0) FROM target_shortfalls WHERE family = 'pacing') AS pacing_cost,
           (SELECT coalesce(sum(cost), 0) FROM kpi_tier_gaps) AS kpi_cost
)
SELECT *, bought - fill_cost - pacing_cost - kpi_cost AS objective,
       NOT EXISTS (SELECT 1 FROM cap_violation_audit WHERE family IN ('variable', 'cell', 'campaign')) AS feasible
FROM figures
