WITH ensembles AS (
    SELECT model, forecast_day, error, list(error) OVER (
        PARTITION BY model, station, forecast_date
        ORDER BY run_datetime RANGE BETWEEN INTERVAL 48 HOURS PRECEDING AND CURRENT ROW
    ) AS members
    FROM pair_errors
    WHERE variable = 'tmax'
)
SELECT model, forecast_day, count(*) AS n_pairs, avg(abs(error)) AS run_mae,
    avg(
        list_avg([abs(a) FOR a IN members])
        - list_avg(flatten([[abs(a - b) FOR b IN members] FOR a IN members])) / 2
    ) AS crps,
    sqrt(avg(error * error)) AS run_rmse, sqrt(avg(pow(list_avg(members), 2))) AS ensemble_rmse,
    sqrt(avg(list_var_pop(members))) AS spread
FROM ensembles
GROUP BY model, forecast_day
