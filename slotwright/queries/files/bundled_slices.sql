-- Every slice of the readable bundle lines, still as JSON.
SELECT file_name, line_no, generate_subscripts(slices, 1) AS position, strategy_id, unnest(slices) AS slice
FROM (
    SELECT file_name, line_no, (bundle ->> 'buying_strategy_id')::BIGINT AS strategy_id,
           json_extract(bundle, '$.slices[*]') AS slices
    FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS bundle FROM bundle_lines)
)
