WITH places AS (SELECT DISTINCT station, longitude, latitude FROM stations_in_states),
nearest_latitude AS (
    SELECT model, run_datetime, station,
        first(a.latitude ORDER BY abs(a.latitude - p.latitude), a.latitude DESC) AS latitude
    FROM (SELECT DISTINCT model, run_datetime, latitude FROM forecast_archive) a, places p
    GROUP BY ALL
),
nearest_longitude AS (
    SELECT model, run_datetime, station,
        first(a.longitude ORDER BY abs(a.longitude - p.longitude), a.longitude DESC) AS longitude
    FROM (SELECT DISTINCT model, run_datetime, longitude FROM forecast_archive) a, places p
    GROUP BY ALL
)
SELECT model, run_datetime, forecast_date, station,
    floor(epoch(forecast_date::TIMESTAMP - run_datetime) / 86400)::INT AS forecast_day,
    latitude AS node_latitude, longitude AS node_longitude,
    temperature_maximum - 273.15 AS model_tmax, temperature_minimum - 273.15 AS model_tmin,
    precipitation AS model_precipitation
FROM nearest_latitude
JOIN nearest_longitude USING (model, run_datetime, station)
JOIN (SELECT DISTINCT model, run_datetime, forecast_date FROM forecast_archive)
    USING (model, run_datetime)
LEFT JOIN forecast_archive USING (model, run_datetime, forecast_date, latitude, longitude)
