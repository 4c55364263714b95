SELECT station,
    coalesce(e.longitude, r.longitude) AS longitude, coalesce(e.latitude, r.latitude) AS latitude,
    r.longitude AS old_longitude, r.latitude AS old_latitude,
    CASE
        WHEN r.latitude IS NULL THEN 'added'
        WHEN e.latitude IS NULL THEN 'registry_only'
        WHEN e.latitude = r.latitude AND e.longitude = r.longitude THEN 'unchanged'
        ELSE 'moved'
    END AS change
FROM load_station_registry r
FULL JOIN exported_positions e USING (station)
