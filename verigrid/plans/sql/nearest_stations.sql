SELECT station,
    (row_number() OVER (PARTITION BY station ORDER BY round(distance_m), neighbour))::INT AS place,
    neighbour, distance_m
FROM station_distances
QUALIFY place <= 5
