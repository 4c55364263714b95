SELECT *
FROM reports_of_both_layouts
QUALIFY origin = min(origin) OVER (PARTITION BY station, obs_date)
