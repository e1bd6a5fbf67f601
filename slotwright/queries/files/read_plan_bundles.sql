SELECT file_name, line_no, position, strategy_id, slice ->> 'slice_id' AS slice_id,
       (slice ->> 'zone_id')::BIGINT AS zone_id, (slice ->> 'banner_id')::BIGINT AS banner_id,
       (slice ->> 'weight')::BIGINT AS weight, (slice ->> 'buy_at_most')::BIGINT AS buy_at_most,
       (slice ->> 'hour')::BIGINT AS hour, slice ->> 'country' AS country, slice ->> 'region' AS region,
       slice ->> 'KPI_TYPE' AS kpi_type, (slice ->> 'KPI_SCORE')::DOUBLE AS kpi_score,
       (slice ->> 'is_programmatic')::BOOLEAN AS is_programmatic,
       (slice ->> 'start_time')::BIGINT AS start_time, (slice ->> 'end_time')::BIGINT AS end_time
FROM bundled_slices
