SELECT *,
       (row_number() OVER (
           ORDER BY zone_id, dma NULLS FIRST, banner_id, weight NULLS FIRST, country NULLS FIRST,
                    region NULLS FIRST, start_time NULLS FIRST, end_time NULLS FIRST, buy_at_most NULLS FIRST
       ) - 1) || '_1741770000' AS slice_id
FROM (
    SELECT DISTINCT zone_id, dma, banner_id, weight, country, region, start_time, end_time, buy_at_most
    FROM window_plan_rows WHERE buy_at_most IS DISTINCT FROM 0
)
