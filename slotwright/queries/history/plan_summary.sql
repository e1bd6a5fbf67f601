SELECT published_at, count(*) AS slices, count(DISTINCT zone_id) AS zones, count(DISTINCT banner_id) AS banners,
       count(*) FILTER (buy_at_most = -1) AS unlimited_slices,
       count(*) FILTER (buy_at_most = 0 OR buy_at_most IS NULL) AS unbought_slices,
       coalesce(sum(buy_at_most) FILTER (buy_at_most > 0 AND zone_id > 0), 0)::BIGINT AS regular_bought,
       coalesce(sum(buy_at_most) FILTER (buy_at_most > 0 AND zone_id <= 0), 0)::BIGINT AS default_bought,
       (sum(copies) - count(*))::BIGINT AS repeated_rows
FROM (SELECT *, count(*) AS copies FROM plan_archive GROUP BY ALL)
GROUP BY published_at
