SELECT station, doy, clim_tmax, n_years
FROM station_climatology
