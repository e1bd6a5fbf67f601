SELECT file_name, layout, count(*) FILTER (reason IS NULL) AS good_lines, count(reason) AS bad_lines,
       count(DISTINCT campaign_id) AS campaigns, coalesce(sum(forecast), 0)::BIGINT AS forecast_sum
FROM (SELECT * FROM read_positional_slices UNION ALL BY NAME SELECT * FROM quarantine_slice_lines)
WHERE layout <> 'header'
GROUP BY file_name, layout
