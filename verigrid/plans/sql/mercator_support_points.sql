SELECT model, run_datetime, horizon, variable, station, longitude, latitude, lat_ts,
    radius * radians(longitude) AS x,
    radius * (asinh(tan(radians(latitude))) - e * atanh(e * sin(radians(latitude)))) AS y,
    observed, forecast
FROM (
    SELECT *, sqrt((2 - 1 / 298.257223563) / 298.257223563) AS e,
        6378137 * cos(radians(lat_ts)) / sqrt(1 - pow(e * sin(radians(lat_ts)), 2)) AS radius,
        unnest(['tmax', 'precipitation']) AS variable, unnest([tmax, precipitation]) AS observed,
        unnest([model_tmax, model_precipitation]) AS forecast
    FROM (
        SELECT *, avg(latitude) OVER (PARTITION BY model, run_datetime, horizon) AS lat_ts
        FROM station_window_summary
    )
)
WHERE observed IS NOT NULL AND forecast IS NOT NULL
