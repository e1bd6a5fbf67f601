SELECT hour_window, count(*) AS slice_rows, count(DISTINCT campaign_id) AS campaigns
FROM window_slices
WHERE NOT regexp_full_match(hour_window, '[0-9]{1,2},[0-9]{1,2}')
   OR try_cast(split_part(hour_window, ',', 2) AS BIGINT)
      NOT BETWEEN try_cast(split_part(hour_window, ',', 1) AS BIGINT) AND 23
GROUP BY hour_window
