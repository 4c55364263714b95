SELECT model, variable,
    (row_number() OVER (PARTITION BY model, variable ORDER BY round(mae, 6) DESC, station))::INT
        AS place,
    station, n_pairs, bias, mae
FROM (
    SELECT model, variable, station, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae
    FROM pair_errors
    WHERE forecast_day BETWEEN 0 AND 5 AND variable <> 'tmin'
    GROUP BY ALL
)
WHERE n_pairs >= 10
QUALIFY place <= 20
