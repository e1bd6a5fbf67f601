WITH zones AS (
    SELECT zone_id, coalesce(sum(forecast), 0)::BIGINT AS zone_forecast, sum(copies)::BIGINT AS slice_rows
    FROM (SELECT zone_id, hour_window, country, region, dma, forecast, count(*) AS copies
          FROM window_slices WHERE zone_id > 0 GROUP BY ALL)
    GROUP BY zone_id
), marked AS (
    SELECT *, quantile_cont(zone_forecast, 0.75) OVER () AS threshold,
           zone_id IN (SELECT zone_id FROM zone_requests WHERE hour_start::DATE = DATE '2025-03-12') AS is_active
    FROM zones
)
SELECT zone_id, zone_forecast, threshold, zone_forecast > threshold AS is_big, is_active,
       is_big AND NOT is_active AS removed, slice_rows
FROM marked
