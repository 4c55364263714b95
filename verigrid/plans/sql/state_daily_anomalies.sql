SELECT region_id, obs_date, count(*) AS n_stations, avg(d.tmax) AS tmax,
    avg(d.tmax - clim_tmax) AS tmax_anomaly, avg(precipitation) AS precipitation
FROM obs_daily d
JOIN stations_in_states USING (station)
JOIN station_climatology c ON c.station = d.station AND c.doy = dayofyear(obs_date)
GROUP BY region_id, obs_date
