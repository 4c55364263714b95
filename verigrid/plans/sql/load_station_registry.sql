SELECT station, first(longitude ORDER BY latitude, longitude) AS longitude,
    min(latitude) AS latitude, count(*) AS n_positions
FROM (SELECT DISTINCT * FROM padded_stations)
WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
GROUP BY station
