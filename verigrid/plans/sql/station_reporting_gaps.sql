SELECT station, obs_date + 1 AS gap_start, next_date - 1 AS gap_end,
    (next_date - obs_date - 1)::INT AS n_days
FROM (
    SELECT station, obs_date, lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS next_date
    FROM obs_daily
)
WHERE next_date - obs_date > 1
