SELECT campaign_id, count(*) AS slice_rows, count(DISTINCT zone_id) AS zones, max(needed_daily_quota) AS quota
FROM open_window_slices ANTI JOIN window_plan_rows USING (campaign_id)
GROUP BY campaign_id
