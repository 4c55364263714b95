WITH held AS (
    SELECT latitude, longitude, region_id, cos(radians(latitude)) AS area
    FROM (SELECT DISTINCT latitude, longitude FROM forecast_archive)
    JOIN state_edges ON y1 <= latitude AND latitude < y2
        AND (x2 - x1) * (latitude - y1) > (longitude - x1) * (y2 - y1)
    GROUP BY latitude, longitude, region_id
    HAVING count(*) % 2 = 1
)
SELECT model, run_datetime, forecast_date, region_id, count(*) AS n_cells,
    sum(area * temperature_maximum) / sum(area) FILTER (temperature_maximum IS NOT NULL) - 273.15
        AS model_tmax,
    sum(area * precipitation) / sum(area) FILTER (precipitation IS NOT NULL) AS model_precipitation,
    max(precipitation) AS max_precipitation
FROM forecast_archive
JOIN held USING (latitude, longitude)
GROUP BY ALL
