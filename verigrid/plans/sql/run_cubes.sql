-- Each model's run of 2024-05-27 as the full product of its axes.
WITH run AS (SELECT * FROM forecast_archive WHERE run_datetime = TIMESTAMP '2024-05-27')
SELECT *
FROM (SELECT DISTINCT model, run_datetime, forecast_date FROM run)
JOIN (SELECT DISTINCT model, latitude FROM run) USING (model)
JOIN (SELECT DISTINCT model, longitude FROM run) USING (model)
LEFT JOIN run USING (model, run_datetime, forecast_date, latitude, longitude)
