WITH distances AS (
    SELECT model, variable, iy, ix, station, forecast - observed AS error,
        2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        ))) AS distance_m
    FROM country_grid_mask a
    JOIN mercator_support_points b ON run_datetime = TIMESTAMP '2024-05-27' AND horizon = 5
    QUALIFY row_number() OVER (
        PARTITION BY model, variable, iy, ix ORDER BY round(distance_m), station
    ) <= 8
)
SELECT model, variable, iy, ix,
    sum(error / pow(greatest(distance_m, 1), 2)) / sum(1 / pow(greatest(distance_m, 1), 2))
        AS gridded_error,
    min(distance_m) AS nearest_m
FROM distances
GROUP BY ALL
