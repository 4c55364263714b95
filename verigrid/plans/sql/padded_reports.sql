-- Raw reports with ids padded and readings that are not finite as null.
SELECT id, obs_date, partition_key,
    CASE
        WHEN length(station) >= 11 THEN station
        WHEN station[1] IN ('+', '-') THEN station[1] || lpad(station[2:], 10, '0')
        ELSE lpad(station, 11, '0')
    END AS station,
    CASE WHEN isfinite(precipitation) THEN precipitation END AS precipitation,
    CASE WHEN isfinite(temperature_maximum) THEN temperature_maximum END AS temperature_maximum,
    CASE WHEN isfinite(temperature_minimum) THEN temperature_minimum END AS temperature_minimum
FROM obs_raw
