SELECT file_name, layout, count(*) AS line_count,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'good') AS good,
       count(*) FILTER (outcome = 'width') AS bad_width,
       count(*) FILTER (outcome = 'number') AS bad_number,
       count(*) FILTER (outcome = 'id') AS bad_id,
       good - count(DISTINCT line_text) FILTER (outcome = 'good') AS repeated,
       CASE WHEN skipped = line_count THEN 'empty'
            WHEN skipped + bad_width = line_count THEN 'wrong_layout'
            WHEN bad_width + bad_number + bad_id > 0 THEN 'damaged'
            ELSE 'ok' END AS status
FROM named_slice_lines
GROUP BY file_name, layout
