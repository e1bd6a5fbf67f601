WITH rules AS (
    SELECT *, unnest([1, 2, 3, 4]) AS place, unnest(['zone_id', 'dma', 'country', 'region']) AS feature,
           unnest([zone_id::VARCHAR, dma, country, region]) AS written
    FROM (SELECT DISTINCT zone_id, coalesce(COLUMNS('^(dma|country|region)$'), '-1') FROM window_plan_rows)
), terms AS (
    SELECT *, string_split(trim(written, '!'), ',') AS items,
           CASE WHEN list_bool_and([regexp_full_match(item, ' *[+-]?[0-9]{1,18} *') FOR item IN items])
                THEN [try_cast(trim(item) AS BIGINT)::VARCHAR FOR item IN items]
                ELSE [to_json(item)::VARCHAR FOR item IN items] END AS operands,
           CASE WHEN contains(written, ',')
                THEN '{"in":["body.features.' || feature || '",[' || array_to_string(operands, ',') || ']]}'
                ELSE '{"==":["body.features.' || feature || '",' || operands[1] || ']}' END AS plain,
           CASE WHEN contains(written, '!') THEN '{"!":[' || plain || ']}' ELSE plain END AS term
    FROM rules
)
SELECT zone_id, dma, country, region,
       concat('{"AND":[', string_agg(term, ',' ORDER BY place) FILTER (written <> '-1'), ']}') AS predicates
FROM terms
GROUP BY zone_id, dma, country, region
