SELECT station,
    CASE
        WHEN station NOT IN (SELECT station FROM padded_stations) THEN 'unregistered'
        WHEN station NOT IN (SELECT station FROM load_station_registry) THEN 'no_position'
        WHEN station NOT IN (SELECT station FROM stations_in_states) THEN 'outside'
        WHEN station NOT IN (SELECT station FROM obs_daily) THEN 'no_observations'
        ELSE 'usable'
    END AS status,
    (SELECT count(*) FROM padded_reports r WHERE r.station = known.station) AS n_reports,
    (SELECT count(*) FROM obs_daily d WHERE d.station = known.station) AS n_days
FROM (SELECT station FROM padded_stations UNION SELECT station FROM padded_reports) known
WHERE station IS NOT NULL
