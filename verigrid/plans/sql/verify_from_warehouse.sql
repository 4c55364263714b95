WITH reports AS (
    SELECT model, run_datetime, horizon, sum(n_reports)::BIGINT AS n_reports
    FROM forecast_obs_pairs p
    JOIN horizons ON forecast_day BETWEEN 0 AND horizon
    JOIN obs_daily d ON d.station = p.station AND d.obs_date = p.forecast_date
    GROUP BY ALL
)
SELECT model, run_datetime, horizon, count(*) AS n_stations, sum(n_days)::BIGINT AS n_pairs, n_reports,
    avg(tmax) AS tmax, avg(clim_tmax) AS clim_tmax, avg(model_tmax) AS model_tmax,
    sqrt(avg(tmax_error * tmax_error)) AS tmax_rmse,
    avg(precipitation) AS precipitation, avg(model_precipitation) AS model_precipitation,
    sqrt(avg(precipitation_error * precipitation_error)) AS precipitation_rmse
FROM station_window_summary
JOIN reports USING (model, run_datetime, horizon)
GROUP BY ALL
