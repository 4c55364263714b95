SELECT model, forecast_day, box_degrees, count(*) AS n_boxes,
    1 - sum(pow(f - o, 2)) / nullif(sum(f * f + o * o), 0) AS fss
FROM (
    SELECT model, forecast_day, box_degrees,
        avg((round(forecast, 6) >= 5)::INT) AS f, avg((round(observed, 6) >= 5)::INT) AS o
    FROM pair_errors, unnest([1, 2, 4]) t(box_degrees)
    WHERE variable = 'precipitation'
    GROUP BY model, run_datetime, forecast_date, forecast_day, box_degrees,
        floor(longitude / box_degrees), floor(latitude / box_degrees)
)
GROUP BY ALL
