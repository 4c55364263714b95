SELECT model, forecast_date, latitude, longitude, run_datetime,
    precipitation, temperature_minimum, temperature_maximum
FROM forecast_archive
QUALIFY run_datetime = max(run_datetime) OVER (PARTITION BY model, forecast_date, latitude, longitude)
