-- The constraints of the seven delivery families, none below zero, with the settings of the soft ones.
WITH sums AS (
    SELECT family, key_text, sum(amount) AS total
    FROM (
        SELECT DISTINCT unnest(['quota', 'pace', 'clicks']) AS family,
               unnest([campaign_id::VARCHAR, concat_ws('|', campaign_id, hour), campaign_id::VARCHAR]) AS key_text,
               unnest([needed_daily_quota, remaining, lifetime_metric_numerator]) AS amount
        FROM regular_hourly_slices
    )
    GROUP BY ALL
), bounds AS (
    SELECT family, key_text, sense, bound FROM configured_constraint_families
    UNION ALL
    SELECT family, key_text, if(family = 'clicks', '=', '<='), total / if(family = 'quota', 1, 5) FROM sums
)
SELECT family, key_text, sense, greatest(0, bound) AS bound,
       CASE family WHEN 'zone_fill' THEN 2 WHEN 'pace' THEN 10 WHEN 'clicks' THEN 5 END AS penalty,
       CASE family WHEN 'pace' THEN 0.1 WHEN 'clicks' THEN 0.25 ELSE 0 END::DOUBLE AS band
FROM bounds
