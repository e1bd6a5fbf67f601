WITH keyed AS (
    SELECT *, max(run_ts) OVER (PARTITION BY zone_id, hour, country, region, campaign_id, banner_id) AS last_run,
           max(run_ts) OVER () AS latest
    FROM (SELECT * REPLACE (coalesce(hour, 0) AS hour, coalesce(country, '0') AS country,
                            coalesce(region, '0') AS region) FROM slice_runs)
)
SELECT zone_id, hour, country, region, campaign_id, banner_id, min(run_ts) AS first_run, last_run,
       count(DISTINCT run_ts) AS runs, max(forecast) FILTER (run_ts = last_run) AS forecast,
       max(kpi_forecast) FILTER (run_ts = last_run) AS kpi_forecast,
       max(weight) FILTER (run_ts = last_run) AS weight, last_run = latest AS is_live
FROM keyed
GROUP BY ALL
