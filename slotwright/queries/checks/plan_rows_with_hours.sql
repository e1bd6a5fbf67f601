-- The plan rows with the UTC hours of day in which they start and end.
SELECT *, (start_time % 86400 + 86400) % 86400 // 3600 AS start_hour,
       (end_time % 86400 + 86400) % 86400 // 3600 AS end_hour
FROM window_plan_rows
