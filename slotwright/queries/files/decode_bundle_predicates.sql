WITH terms AS (
    SELECT *, generate_subscripts(listed, 1) AS term_no, unnest(listed) AS term
    FROM (SELECT *, json_extract(slice, '$.predicates.AND[*]') AS listed FROM bundled_slices)
), opened AS (
    SELECT *, json_keys(term)[1] = '!' AS negated,
           CASE WHEN negated THEN json_extract(term, '/!/0') ELSE term END AS body,
           json_keys(body)[1] AS comparison,
           json_extract(body, '/' || comparison) AS pair,
           CASE comparison WHEN 'in' THEN json_extract(pair, '$[1][*]') ELSE [json_extract(pair, '$[1]')] END AS items
    FROM terms
)
SELECT file_name, line_no, position, term_no, slice ->> 'slice_id' AS slice_id,
       substr(pair ->> 0, length('body.features.') + 1) AS feature, negated, comparison,
       [json_extract_string(item, '$') FOR item IN items] AS operands,
       len([item FOR item IN items IF json_type(item) = 'VARCHAR']) = 0 AS is_numeric
FROM opened
