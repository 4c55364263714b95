WITH errors AS (SELECT * FROM pair_errors WHERE variable = 'tmax')
SELECT model, forecast_day, d.forecast_date,
    count(*) FILTER (e.forecast_date = d.forecast_date) AS n_pairs,
    avg(abs(error)) FILTER (e.forecast_date = d.forecast_date) AS mae,
    count(*) AS n_pairs_7d, avg(error) AS bias_7d, avg(abs(error)) AS mae_7d
FROM (SELECT DISTINCT model, forecast_day, forecast_date FROM errors) d
JOIN errors e USING (model, forecast_day)
WHERE e.forecast_date BETWEEN d.forecast_date - 6 AND d.forecast_date
GROUP BY model, forecast_day, d.forecast_date
