WITH cells AS (
    SELECT *, row_number() OVER (ORDER BY zone_id, first_hour, last_hour, dma, country, region) AS cell,
           [{'excludes': written = '-1' OR contains(written, '!'),
             'items': CASE WHEN written = '-1' THEN [] ELSE string_split(trim(written, '!'), ',') END}
            FOR written IN [dma, country, region]] AS rules
    FROM (SELECT DISTINCT zone_id, first_hour, last_hour, dma, country, region
          FROM prepare_window_slices WHERE zone_id > 0)
), compared AS (
    SELECT zone_id, a.cell,
           a.cell <> b.cell AND a.first_hour <= b.last_hour AND b.first_hour <= a.last_hour AND list_bool_and([
               CASE WHEN r[1].excludes AND r[2].excludes THEN true
                    WHEN r[1].excludes THEN NOT list_has_all(r[1].items, r[2].items)
                    WHEN r[2].excludes THEN NOT list_has_all(r[2].items, r[1].items)
                    ELSE list_has_any(r[1].items, r[2].items) END
               FOR r IN list_zip(a.rules, b.rules)]) AS meets
    FROM cells AS a JOIN cells AS b USING (zone_id)
)
SELECT zone_id, count(DISTINCT cell) AS cells, count(*) FILTER (meets) // 2 AS overlapping_pairs,
       count(DISTINCT cell) FILTER (meets) AS overlapping_cells
FROM compared
GROUP BY zone_id
