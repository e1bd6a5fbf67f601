SELECT zone_id, hour, cap, row_sum_cap, round(cap / 5)::BIGINT AS fill_target, fill_penalty AS penalty,
       coalesce(fill_target > 25 AND penalty > 0, false) AS target_active
FROM penalty_weights, (SELECT zone_id, hour, sum(cell_cap)::BIGINT AS cap FROM cell_supply_caps GROUP BY ALL)
JOIN (SELECT zone_id, hour, sum(forecast)::BIGINT AS row_sum_cap FROM regular_hourly_slices GROUP BY ALL)
    USING (zone_id, hour)
