SELECT * EXCLUDE (buy_at_most), concat_ws('|', dma, country, region) AS features, buy_at_most
FROM (
    SELECT * REPLACE (
        coalesce(nullif(region, ''), '-1') AS region,
        coalesce(nullif(country, ''), '-1') AS country,
        coalesce(nullif(dma, ''), '-1') AS dma
    )
    FROM window_plan_rows WHERE buy_at_most IS DISTINCT FROM 0
)
