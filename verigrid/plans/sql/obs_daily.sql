SELECT station, obs_date,
    (max(temperature_maximum) - 32) * 5 / 9 AS tmax,
    (min(nullif(temperature_minimum, 9999.9)) - 32) * 5 / 9 AS tmin,
    sum(precipitation) * 25.4 AS precipitation,
    count(*) AS n_reports
FROM usable_reports
GROUP BY station, obs_date
