SELECT *, bought / nullif(forecast, 0) AS fill_rate, bought = 0 AND forecast <> 0 AS zero_fill
FROM (
    SELECT zone_id, count(*) AS plan_rows, coalesce(sum(buy_at_most), 0)::BIGINT AS bought,
           coalesce(sum(forecast), 0)::BIGINT AS forecast
    FROM window_plan_rows GROUP BY zone_id
)
