WITH places AS (
    SELECT run_ts, zone_id, hour, max(forecast) AS forecast
    FROM slice_runs WHERE zone_id > 0 AND forecast > 0 AND hour BETWEEN hour(run_ts) AND 23
    GROUP BY run_ts, zone_id, hour, coalesce(country, '0'), coalesce(region, '0')
), supplies AS (
    SELECT run_ts, zone_id, run_ts::DATE AS day, hour, sum(forecast) AS supply FROM places GROUP BY ALL
), actuals AS (
    SELECT zone_id, hour_start::DATE AS day, hour(hour_start) AS hour, max(requests) AS requests
    FROM zone_requests WHERE requests IS NOT NULL GROUP BY ALL
)
SELECT run_ts, hour - hour(run_ts) AS lead_hours, count(*) AS zones, sum(supply)::BIGINT AS predicted,
       sum(requests)::BIGINT AS actual, sum(abs(supply - requests))::BIGINT AS absolute_error,
       absolute_error / nullif(actual, 0) AS error_share
FROM supplies JOIN actuals USING (zone_id, day, hour)
GROUP BY run_ts, lead_hours
