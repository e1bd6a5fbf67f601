SELECT count(*) FILTER (slice_class = 'default') AS default_rows,
       count(*) FILTER (slice_class = 'default' AND is_programmatic) AS programmatic_rows,
       count(DISTINCT banner_id) FILTER (slice_class = 'default') AS default_banners,
       default_rows = default_banners AS one_per_banner,
       count(DISTINCT banner_id) FILTER (own_defaults > 1) AS banners_with_many,
       count(DISTINCT banner_id) FILTER (own_defaults = 0) AS banners_without
FROM (
    SELECT *, count(*) FILTER (slice_class = 'default') OVER (PARTITION BY banner_id) AS own_defaults
    FROM prepare_hourly_slices
)
