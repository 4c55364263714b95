SELECT station, max(obs_date) AS last_date,
    (max(latest) - max(obs_date))::INT AS days_silent,
    coalesce(days_silent > 3, true) AS silent
FROM load_station_registry
LEFT JOIN (SELECT *, max(obs_date) OVER () AS latest FROM obs_daily) USING (station)
GROUP BY station
