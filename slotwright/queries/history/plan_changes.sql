WITH amounts AS (
    SELECT published_at AS plan_time, zone_id, hour, country, region, banner_id,
           max(coalesce(buy_at_most, 0)) AS amount
    FROM plan_archive GROUP BY ALL
), steps AS (
    SELECT published_at, lag(published_at) OVER (ORDER BY published_at) AS previous_at
    FROM (SELECT DISTINCT published_at FROM plan_archive)
    QUALIFY previous_at IS NOT NULL
)
SELECT published_at, previous_at, zone_id, hour, country, region, banner_id,
       CASE WHEN earlier.amount IS NULL THEN 'added' WHEN later.amount IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       earlier.amount AS old_amount, later.amount AS new_amount
FROM (SELECT * FROM steps JOIN amounts ON plan_time = previous_at) AS earlier
FULL JOIN (SELECT * FROM steps JOIN amounts ON plan_time = published_at) AS later
    USING (published_at, previous_at, zone_id, hour, country, region, banner_id)
WHERE earlier.amount IS DISTINCT FROM later.amount
