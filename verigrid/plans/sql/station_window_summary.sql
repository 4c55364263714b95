SELECT *, model_tmax - tmax AS tmax_error, model_precipitation - precipitation AS precipitation_error
FROM (
    SELECT model, run_datetime, horizon, station, longitude, latitude, count(*) AS n_days,
        coalesce(sum(precipitation), 0) AS precipitation,
        coalesce(sum(model_precipitation), 0) AS model_precipitation,
        avg(tmax) AS tmax, avg(clim_tmax) AS clim_tmax, avg(model_tmax) AS model_tmax
    FROM forecast_obs_pairs
    JOIN horizons ON forecast_day BETWEEN 0 AND horizon
    GROUP BY ALL
)
