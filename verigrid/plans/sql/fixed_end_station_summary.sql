WITH places AS (SELECT DISTINCT station, longitude, latitude FROM exported_stations_in_states),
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
),
samples AS (
    SELECT *
    FROM nearest_latitude
    JOIN nearest_longitude USING (model, run_datetime, station)
    JOIN (SELECT DISTINCT model, run_datetime, forecast_date FROM forecast_archive)
        USING (model, run_datetime)
    JOIN horizons ON run_datetime = DATE '2024-06-11' - horizon
    LEFT JOIN forecast_archive USING (model, run_datetime, forecast_date, latitude, longitude)
    WHERE forecast_date BETWEEN run_datetime AND DATE '2024-06-11'
)
SELECT *, model_tmax - tmax AS tmax_error, model_precipitation - precipitation AS precipitation_error
FROM (
    SELECT model, run_datetime, horizon, s.station, p.longitude, p.latitude, count(*) AS n_days,
        coalesce(sum(d.precipitation), 0) AS precipitation,
        coalesce(sum(s.precipitation), 0) AS model_precipitation,
        avg(tmax) AS tmax, avg(clim_tmax) AS clim_tmax, avg(temperature_maximum - 273.15) AS model_tmax
    FROM samples s
    JOIN places p ON p.station = s.station
    JOIN obs_daily d ON d.station = s.station AND d.obs_date = forecast_date
    JOIN station_climatology c ON c.station = s.station AND c.doy = dayofyear(forecast_date)
    GROUP BY ALL
)
