-- One row per pair and variable that has both an observed and a forecast value.
SELECT *, forecast - observed AS error
FROM (
    SELECT model, run_datetime, forecast_date, station, forecast_day, longitude, latitude,
        unnest(['tmax', 'tmin', 'precipitation']) AS variable,
        unnest([tmax, tmin, precipitation]) AS observed,
        unnest([model_tmax, model_tmin, model_precipitation]) AS forecast
    FROM forecast_obs_pairs
)
WHERE observed IS NOT NULL AND forecast IS NOT NULL
