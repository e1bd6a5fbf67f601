SELECT campaign_id, campaign_cap, quota, today_impressions,
       ceil(greatest(0, quota * 1.1::DOUBLE - today_impressions))::BIGINT AS pacing_target,
       ceil(greatest(0, quota * 1.1::DOUBLE - today_impressions::HUGEINT * slices))::BIGINT AS row_sum_target,
       max(quota) OVER () AS penalty, max(quota) OVER () > 0 AS target_active
FROM (
    SELECT campaign_id, today_impressions, max(remaining) AS campaign_cap, max(needed_daily_quota) AS quota,
           count(*) AS slices
    FROM regular_hourly_slices GROUP BY ALL
)
