SELECT model, forecast_day, count(*) AS n_pairs,
    avg(abs(error)) AS model_mae, avg(abs(d.tmax - observed)) AS baseline_mae,
    1 - model_mae / nullif(baseline_mae, 0) AS skill,
    avg(run_datetime::DATE - obs_date) AS mean_age_days
FROM pair_errors p
ASOF JOIN obs_daily d ON d.station = p.station AND obs_date < run_datetime::DATE
WHERE variable = 'tmax' AND forecast_day >= 0
GROUP BY model, forecast_day
