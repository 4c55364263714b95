SELECT model, run_datetime, forecast_date, s.station, forecast_day, longitude, latitude,
    tmax, tmin, precipitation, clim_tmax, model_tmax, model_tmin, model_precipitation
FROM sample_models_at_stations s
JOIN load_station_registry r ON r.station = s.station
JOIN obs_daily d ON d.station = s.station AND d.obs_date = forecast_date
JOIN station_climatology c ON c.station = s.station AND c.doy = dayofyear(forecast_date)
