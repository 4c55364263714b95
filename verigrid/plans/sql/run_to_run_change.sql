SELECT a.model, a.run_datetime, a.forecast_date, previous_run, count(*) AS n_cells,
    avg(abs(a.temperature_maximum - b.temperature_maximum)) AS tmax_change,
    avg(abs(a.precipitation - b.precipitation)) AS precipitation_change
FROM forecast_archive a
JOIN (
    SELECT *, lag(run_datetime) OVER (PARTITION BY model ORDER BY run_datetime) AS previous_run
    FROM (SELECT DISTINCT model, run_datetime FROM forecast_archive)
) USING (model, run_datetime)
JOIN forecast_archive b ON b.run_datetime = previous_run AND b.model = a.model
    AND b.forecast_date = a.forecast_date AND b.latitude = a.latitude AND b.longitude = a.longitude
GROUP BY ALL
