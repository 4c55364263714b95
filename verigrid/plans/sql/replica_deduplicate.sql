SELECT id, obs_date, partition_key, precipitation, station, temperature_maximum, temperature_minimum,
    min(imported_at) AS imported_at, count(*) AS n_copies
FROM obs_replica
GROUP BY ALL
