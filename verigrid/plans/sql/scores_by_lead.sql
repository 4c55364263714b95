SELECT model, variable, forecast_day, count(*) AS n_pairs,
    avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM pair_errors
GROUP BY ALL
