SELECT DISTINCT slice_id, published_at::DATE AS plan_date, hour, published_at, zone_id, banner_id, country, region,
       buy_at_most
FROM plan_archive AS slice
WHERE published_at = (
    SELECT max(plan.published_at)
    FROM (SELECT DISTINCT published_at FROM plan_archive) AS plan
    WHERE plan.published_at::DATE = slice.published_at::DATE
      AND (slice.hour = -1 OR slice.hour >= hour(plan.published_at))
)
