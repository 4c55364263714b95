SELECT model, variable, forecast_day, count(*) AS n_pairs, sum(1 / group_size) AS total_weight,
    sum(error / group_size) / total_weight AS bias,
    sum(abs(error) / group_size) / total_weight AS mae,
    sqrt(sum(error * error / group_size) / total_weight) AS rmse
FROM pair_errors
JOIN colocated_station_groups USING (station)
GROUP BY model, variable, forecast_day
