SELECT model, run_datetime, forecast_date, station, forecast_day,
    model_tmax - tmax AS tmax_error, model_precipitation - precipitation AS precipitation_error
FROM forecast_obs_pairs
