SELECT *,
    list_sum([(15 + 2.5 * step <= round(model_tmax, 6))::INT FOR step IN range(11)])::INT AS tmax_band,
    list_sum([
        (level <= round(model_precipitation, 6))::INT
        FOR level IN [0, 5, 10, 20, 30, 40, 50, 70, 90, 120, 150, 200, 250]
    ])::INT AS precipitation_band
FROM (
    SELECT model, run_datetime, horizon, latitude, longitude, count(*) AS n_days,
        avg(temperature_maximum) - 273.15 AS model_tmax, sum(precipitation) AS model_precipitation
    FROM forecast_archive
    JOIN horizons ON floor(epoch(forecast_date::TIMESTAMP - run_datetime) / 86400) BETWEEN 0 AND horizon
    GROUP BY ALL
)
