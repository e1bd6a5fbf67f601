SELECT campaign_id,
       CASE WHEN u <> l THEN least(1, greatest(0, (g * u - c) / (u - l))) END AS lifetime_goal,
       CASE WHEN r <> 0 THEN least(1, greatest(0, (g * (l + r) - c) / r)) END AS daily_goal,
       least(lifetime_goal, daily_goal) AS goal_low, greatest(lifetime_goal, daily_goal) AS goal_high
FROM (
    SELECT campaign_id, max(coalesce(kpi_goal, 0)) AS g, max(coalesce(units, 0)) AS u,
           max(coalesce(lifetime_impressions, 0)) AS l, max(coalesce(lifetime_metric_numerator, 0)) AS c,
           max(remaining) AS r
    FROM prepare_window_slices WHERE kpi_type = 'CTR' GROUP BY campaign_id
)
