WITH terms AS (
    SELECT campaign_id, run_ts, max(needed_daily_quota) AS needed_daily_quota, max(units) AS units,
           max(kpi_goal) AS kpi_goal
    FROM slice_runs GROUP BY ALL
), starts AS (
    SELECT *, row_number() OVER in_order AS run_no, count(*) OVER (PARTITION BY campaign_id) AS all_runs
    FROM terms
    WINDOW in_order AS (PARTITION BY campaign_id ORDER BY run_ts)
    QUALIFY run_no = 1 OR needed_daily_quota IS DISTINCT FROM lag(needed_daily_quota) OVER in_order
        OR units IS DISTINCT FROM lag(units) OVER in_order OR kpi_goal IS DISTINCT FROM lag(kpi_goal) OVER in_order
)
SELECT campaign_id, row_number() OVER versions AS version_no, run_ts AS valid_from,
       lead(run_ts) OVER versions AS valid_to, needed_daily_quota, units, kpi_goal,
       coalesce(lead(run_no) OVER versions, all_runs + 1) - run_no AS runs
FROM starts
WINDOW versions AS (PARTITION BY campaign_id ORDER BY run_ts)
