WITH gfs AS (SELECT * FROM forecast_archive WHERE model = 'GFS'),
ecmwf AS (SELECT * FROM forecast_archive WHERE model = 'ECMWF'),
nearest_latitude AS (
    SELECT run_datetime, g.latitude,
        first(e.latitude ORDER BY abs(e.latitude - g.latitude), e.latitude DESC) AS node_latitude
    FROM (SELECT DISTINCT run_datetime, latitude FROM gfs) g
    JOIN (SELECT DISTINCT run_datetime, latitude FROM ecmwf) e USING (run_datetime)
    GROUP BY ALL
),
nearest_longitude AS (
    SELECT run_datetime, g.longitude,
        first(e.longitude ORDER BY abs(e.longitude - g.longitude), e.longitude DESC) AS node_longitude
    FROM (SELECT DISTINCT run_datetime, longitude FROM gfs) g
    JOIN (SELECT DISTINCT run_datetime, longitude FROM ecmwf) e USING (run_datetime)
    GROUP BY ALL
)
SELECT g.run_datetime, g.forecast_date, g.latitude, g.longitude,
    g.temperature_maximum - e.temperature_maximum AS tmax_difference,
    g.precipitation - e.precipitation AS precipitation_difference
FROM gfs g
JOIN (SELECT DISTINCT run_datetime, forecast_date FROM ecmwf) USING (run_datetime, forecast_date)
JOIN nearest_latitude USING (run_datetime, latitude)
JOIN nearest_longitude USING (run_datetime, longitude)
LEFT JOIN ecmwf e ON e.run_datetime = g.run_datetime AND e.forecast_date = g.forecast_date
    AND e.latitude = node_latitude AND e.longitude = node_longitude
