WITH demand AS (
    SELECT coalesce(sum(remaining) FILTER (kind = 'scored'), 0) AS scored,
           nullif(sum(remaining) FILTER (kind = 'daily'), 0) AS daily,
           coalesce(sum(remaining) FILTER (kind = 'programmatic'), 0) AS programmatic,
           nullif(sum(remaining) FILTER (kind = 'regular'), 0) AS regular,
           (SELECT max(needed_daily_quota) FROM regular_hourly_slices) AS max_goal
    FROM (
        SELECT 'regular' AS kind, campaign_id, remaining FROM regular_hourly_slices
        UNION SELECT 'scored', campaign_id, remaining FROM regular_hourly_slices WHERE is_scored
        UNION SELECT 'daily', campaign_id, remaining FROM regular_hourly_slices WHERE NOT skip_daily_goal
        UNION SELECT 'programmatic', campaign_id, remaining FROM prepare_hourly_slices WHERE is_programmatic
    )
)
SELECT scored / daily AS kpi_balance, kpi_balance * programmatic / regular AS programmatic_balance, max_goal,
       max_goal * kpi_balance * 0.2 AS fill_penalty, trunc(max_goal * kpi_balance / 3)::BIGINT AS kpi_penalty
FROM demand
