WITH donors AS (
    SELECT n.station, neighbour, avg(own.tmax - other.tmax) AS shift
    FROM nearest_stations n
    JOIN obs_daily own ON own.station = n.station
    JOIN obs_daily other ON other.station = neighbour AND other.obs_date = own.obs_date
    GROUP BY ALL
    HAVING count(*) >= 30
)
SELECT g.station, obs_date, count(*)::INT AS n_donors,
    median(d.tmax + shift) AS tmax, median(d.precipitation) AS precipitation
FROM station_reporting_gaps g
JOIN donors ON donors.station = g.station
JOIN obs_daily d ON d.station = neighbour AND obs_date BETWEEN gap_start AND gap_end
GROUP BY ALL
