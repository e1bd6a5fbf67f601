WITH absent_slices AS (
    SELECT * FROM open_window_slices ANTI JOIN window_plan_rows USING (zone_id)
), cells AS (
    SELECT zone_id, greatest(0, coalesce(max(forecast), 0)) AS supply
    FROM absent_slices GROUP BY zone_id, first_hour, last_hour, dma, country, region
)
SELECT *
FROM (SELECT zone_id, count(*) AS slice_rows, count(DISTINCT campaign_id) AS campaigns FROM absent_slices GROUP BY ALL)
JOIN (SELECT zone_id, sum(supply)::BIGINT AS supply FROM cells GROUP BY ALL) USING (zone_id)
