-- The seven checks, once over all zones and once over regular zones only.
WITH modes AS (
    SELECT unnest([false, true]) AS regular_only
), given AS (
    SELECT * FROM modes JOIN open_window_slices ON NOT regular_only OR zone_id > 0
), planned AS (
    SELECT * FROM modes JOIN plan_rows_with_hours ON NOT regular_only OR zone_id > 1
), offences AS (
    SELECT regular_only, 1 AS position
    FROM (SELECT regular_only, campaign_id FROM given EXCEPT SELECT regular_only, campaign_id FROM planned)
    UNION ALL
    SELECT regular_only, 2
    FROM (SELECT regular_only, campaign_id, coalesce(sum(buy_at_most), 0) AS bought FROM planned GROUP BY ALL)
    LEFT JOIN given USING (regular_only, campaign_id)
    GROUP BY regular_only, campaign_id, bought
    HAVING bought + coalesce(max(lifetime_impressions), 0) > coalesce(max(units), 0) * 1.1::DOUBLE
    UNION ALL
    SELECT regular_only, 3 FROM planned
    WHERE (start_time BETWEEN 1735689600 AND 1767225599 AND end_time BETWEEN 1735689600 AND 1767225599) IS NOT TRUE
    UNION ALL
    SELECT regular_only, 4 FROM planned GROUP BY regular_only, zone_id
    HAVING coalesce(sum(buy_at_most), 0) = 0 AND sum(forecast) <> 0
    UNION ALL
    SELECT regular_only, 5
    FROM (SELECT regular_only, zone_id FROM given EXCEPT SELECT regular_only, zone_id FROM planned)
    UNION ALL
    SELECT regular_only, 6 FROM modes ANTI JOIN planned USING (regular_only)
    UNION ALL
    SELECT regular_only, 7
    FROM modes ANTI JOIN (SELECT * FROM planned WHERE 9 BETWEEN start_hour AND end_hour) USING (regular_only)
), checks (position, check_name, severity) AS (
    VALUES (1, 'check_campaign_presence', 'Warning'), (2, 'check_campaign_unit_limit', 'Failed'),
           (3, 'check_time', 'Failed'), (4, 'check_zones', 'Warning'), (5, 'check_zone_presence', 'Warning'),
           (6, 'check_empty', 'Failed'), (7, 'check_time_presence', 'Failed')
)
SELECT regular_only, position::BIGINT AS position, check_name,
       CASE count(offences.position) WHEN 0 THEN 'Passed' ELSE severity END AS result,
       count(offences.position) AS offenders
FROM (SELECT * FROM modes, checks) LEFT JOIN offences USING (regular_only, position)
GROUP BY regular_only, position, check_name, severity
