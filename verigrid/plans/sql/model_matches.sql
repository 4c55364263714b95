-- The runs, dates, stations and variables that both models forecast and the station observed.
SELECT variable, g.forecast_day, forecast_date, g.observed, g.forecast AS gfs, e.forecast AS ecmwf
FROM pair_errors g
JOIN pair_errors e USING (run_datetime, forecast_date, station, variable)
WHERE g.model = 'GFS' AND e.model = 'ECMWF'
