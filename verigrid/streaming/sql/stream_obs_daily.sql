SELECT *
FROM obs_daily
