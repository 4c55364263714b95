SELECT own.station, own.obs_date, own.tmax, count(*)::INT AS n_neighbours,
    median(other.tmax) AS neighbour_tmax, own.tmax - median(other.tmax) AS departure
FROM obs_daily own
JOIN nearest_stations n ON n.station = own.station
JOIN obs_daily other ON other.station = n.neighbour AND other.obs_date = own.obs_date
GROUP BY own.station, own.obs_date, own.tmax
HAVING n_neighbours >= 3 AND round(abs(departure), 6) > 10
