-- The first refresh, which finds the archive empty.
SELECT model, run_datetime, count(*) AS n_rows, 'new' AS status
FROM forecast_rows
GROUP BY model, run_datetime
