SELECT model, forecast_day, count(*) AS n_pairs,
    avg(error * error) AS model_mse, avg(pow(baseline - observed, 2)) AS baseline_mse,
    IF(baseline_mse < 1e-12, NULL, 1 - model_mse / baseline_mse) AS skill,
    IF(
        least(var_pop(forecast - baseline), var_pop(observed - baseline)) < 1e-12,
        NULL, corr(forecast - baseline, observed - baseline)
    ) AS anomaly_correlation
FROM (
    SELECT *, (
        SELECT avg(tmax)
        FROM obs_daily d
        WHERE d.station = p.station AND dayofyear(obs_date) = dayofyear(forecast_date)
            AND year(obs_date) < year(forecast_date)
    ) AS baseline
    FROM pair_errors p
    WHERE variable = 'tmax'
)
WHERE baseline IS NOT NULL
GROUP BY model, forecast_day
