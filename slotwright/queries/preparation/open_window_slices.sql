-- Window slices that are well formed and end at hour 9 or later, with missing rules read as "any".
SELECT * REPLACE (
           coalesce(dma, '-1') AS dma, coalesce(country, '-1') AS country, coalesce(region, '-1') AS region
       ),
       try_cast(split_part(hour_window, ',', 1) AS BIGINT) AS first_hour,
       try_cast(split_part(hour_window, ',', 2) AS BIGINT) AS last_hour
FROM window_slices
WHERE regexp_full_match(hour_window, '[0-9]{1,2},[0-9]{1,2}')
  AND first_hour <= last_hour AND last_hour BETWEEN 9 AND 23
