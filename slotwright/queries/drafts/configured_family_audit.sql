WITH levels AS (
    SELECT family, key_text, sense, bound, penalty, band, sum(coefficient * amount) AS achieved
    FROM configured_members
    JOIN drafted_variables ON variable_key = concat_ws('|', zone_id, hour, country, region, campaign_id, banner_id)
    GROUP BY ALL
)
SELECT family, key_text, sense, bound, achieved,
       round(greatest(0, CASE sense WHEN '>=' THEN bound - achieved WHEN '<=' THEN achieved - bound
                                    ELSE abs(achieved - bound) END - band * bound), 6) AS miss,
       penalty * miss AS cost
FROM levels
