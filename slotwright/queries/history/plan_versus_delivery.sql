WITH counters AS (
    SELECT run_ts, banner_id, max(lifetime_impressions) AS counter
    FROM slice_runs WHERE lifetime_impressions IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, (SELECT max(published_at) FROM plan_archive
               WHERE published_at >= run_ts AND published_at < next_run_ts) AS published_at
    FROM (SELECT run_ts, lead(run_ts) OVER (ORDER BY run_ts) AS next_run_ts FROM slice_runs GROUP BY run_ts)
), compared AS (
    SELECT steps.run_ts, earlier.banner_id, next_run_ts, steps.published_at,
           coalesce(sum(buy_at_most) FILTER (buy_at_most > 0 AND slice.hour = hour(steps.run_ts)), 0)::BIGINT
               AS planned,
           later.counter - earlier.counter AS delivered, count(*) FILTER (buy_at_most = -1) > 0 AS unlimited
    FROM steps
    JOIN counters AS earlier ON earlier.run_ts = steps.run_ts
    JOIN counters AS later ON later.run_ts = next_run_ts AND later.banner_id = earlier.banner_id
    LEFT JOIN (SELECT DISTINCT * FROM plan_archive) AS slice
        ON slice.published_at = steps.published_at AND slice.banner_id = earlier.banner_id
    GROUP BY ALL
)
SELECT *, delivered / nullif(planned, 0) AS delivery_rate FROM compared
