SELECT iy, ix, latitude, longitude, min(region_id) AS region_id
FROM (
    SELECT iy, ix, latitude, longitude, region_id
    FROM (SELECT range::INT AS iy, (range + 292) / 10 AS latitude FROM range(209))
    JOIN state_edges ON y1 <= latitude AND latitude < y2
    JOIN (SELECT range::INT AS ix, (range - 1248) / 10 AS longitude FROM range(445))
        ON (x2 - x1) * (latitude - y1) > (longitude - x1) * (y2 - y1)
    GROUP BY iy, ix, latitude, longitude, region_id
    HAVING count(*) % 2 = 1
)
GROUP BY ALL
