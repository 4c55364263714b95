SELECT id, station, obs_date, partition_key,
    CASE
        WHEN station IS NULL THEN 'no_station'
        WHEN obs_date IS NULL THEN 'no_date'
        WHEN isfinite(temperature_maximum) IS NOT TRUE THEN 'tmax_missing'
        WHEN temperature_maximum = 9999.9 THEN 'tmax_sentinel'
        WHEN isfinite(precipitation) IS NOT TRUE THEN 'precipitation_missing'
        WHEN precipitation = 99.9 THEN 'precipitation_sentinel'
    END AS reason
FROM obs_raw
WHERE reason IS NOT NULL
