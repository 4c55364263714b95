SELECT model, horizon, region_id, state,
    count(DISTINCT station) AS n_stations, count(*) AS n_summaries,
    avg(tmax_error) AS tmax_bias, avg(abs(tmax_error)) AS tmax_mae,
    avg(precipitation_error) AS precipitation_bias,
    avg(abs(precipitation_error)) AS precipitation_mae
FROM station_window_summary
JOIN stations_in_states USING (station)
GROUP BY ALL
