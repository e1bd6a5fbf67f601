SELECT * EXCLUDE (
    layout, hour_window, domain, dma, start_time, end_time, limitation, priority, experiment_percentage
)
FROM typed_slice_lines
WHERE layout = 'header'
