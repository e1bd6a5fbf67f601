WITH kept AS (
    SELECT * FROM hourly_slices WHERE NOT coalesce(needed_daily_quota = 0 AND NOT skip_daily_goal, false)
), entries AS (
    SELECT * FROM (SELECT campaign_id AS campaign, COLUMNS(*)::VARCHAR FROM kept)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE campaign)))
)
SELECT column_name, count(campaign) FILTER (content IS NULL) AS null_rows,
       count(DISTINCT campaign) FILTER (content IS NULL) AS null_campaigns,
       count(*) FILTER (content = CASE column_type WHEN 'DOUBLE' THEN '-1.0' ELSE '-1' END) AS marker_rows,
       null_rows / nullif(count(campaign), 0) AS null_share
FROM (DESCRIBE hourly_slices) LEFT JOIN entries USING (column_name)
GROUP BY column_name
