-- The great-circle distance between every two stations.
SELECT a.station, b.station AS neighbour,
    2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) AS distance_m
FROM load_station_registry a
JOIN load_station_registry b ON a.station <> b.station
