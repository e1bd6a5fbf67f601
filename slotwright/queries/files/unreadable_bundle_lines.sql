SELECT *
FROM bundle_lines
WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text, '$.slices') END IS DISTINCT FROM 'ARRAY'
