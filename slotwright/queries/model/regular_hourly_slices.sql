-- The prepared slices that the allocation is made for.
SELECT *, kpi_type IN ('CTR', 'Interaction') AS is_scored
FROM prepare_hourly_slices
WHERE slice_class = 'regular'
