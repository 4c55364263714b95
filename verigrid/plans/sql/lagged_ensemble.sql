SELECT model, own.run_datetime, forecast_date, latitude, longitude, count(*) AS n_members,
    avg(m.temperature_maximum) - 273.15 AS tmax_mean, stddev_pop(m.temperature_maximum) AS tmax_spread,
    avg(m.precipitation) AS precipitation_mean
FROM forecast_archive own
JOIN forecast_archive m USING (model, forecast_date, latitude, longitude)
WHERE m.run_datetime BETWEEN own.run_datetime - INTERVAL 48 HOURS AND own.run_datetime
GROUP BY ALL
