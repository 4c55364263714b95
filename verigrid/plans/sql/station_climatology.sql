SELECT station, doy, DATE '2023-01-01' + (doy - 1) AS clim_date,
    (avg(maximum) - 32) * 5 / 9 AS clim_tmax,
    count(*) AS n_years
FROM (
    SELECT station, dayofyear(obs_date)::INT AS doy, max(temperature_maximum) AS maximum
    FROM padded_reports
    WHERE station IS NOT NULL AND obs_date IS NOT NULL AND temperature_maximum <> 9999.9
    GROUP BY station, obs_date
)
GROUP BY station, doy
