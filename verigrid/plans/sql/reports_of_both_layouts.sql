-- Identified reports of the current and the older layout, under the current names.
WITH layouts AS (
    SELECT station, obs_date, precipitation, temperature_maximum, temperature_minimum,
        'current' AS origin
    FROM obs_raw
    UNION ALL
    SELECT station_id,
        CASE WHEN regexp_full_match(obs_date, '\d{4}-\d\d-\d\d') AND obs_date >= '0001'
            THEN TRY_CAST(obs_date AS DATE) END,
        prcipitation, maxtemp, mintemp, 'legacy'
    FROM obs_legacy
)
SELECT
    CASE
        WHEN length(station) >= 11 THEN station
        WHEN station[1] IN ('+', '-') THEN station[1] || lpad(station[2:], 10, '0')
        ELSE lpad(station, 11, '0')
    END AS station,
    * EXCLUDE (station)
FROM layouts
WHERE station IS NOT NULL AND obs_date IS NOT NULL
