SELECT d.station, obs_date, doy, tmax, tmin, precipitation, clim_tmax,
    d.station IN (SELECT station FROM stations_in_states) AS located
FROM obs_daily d
JOIN station_climatology c ON c.station = d.station AND c.doy = dayofyear(obs_date)
WHERE obs_date >= DATE '2024-05-01'
