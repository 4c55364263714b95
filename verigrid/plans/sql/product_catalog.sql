SELECT model, run_datetime, horizon, variable, panel,
    format('{}_{}_USA_{}_0-{}', replace(source, ' ', '-'), run_date, variable[:6], horizon)
        AS product_name,
    format(
        '{} - {}{}{} - {} days', source, run_date, chr(10),
        IF(variable = 'tmax', '2m maximum temperature', 'Cumulative Precipitation'), horizon
    ) AS title,
    n_stations
FROM (
    SELECT model, run_datetime, horizon, variable, count(*) AS n_stations,
        strftime(run_datetime, '%Y-%m-%d') AS run_date,
        unnest(['forecast', 'observed', 'error']) AS panel,
        unnest([model || ' operational', 'ISD', model || ' operational-ISD']) AS source
    FROM mercator_support_points
    WHERE run_datetime::TIME = TIME '00:00:00'
    GROUP BY model, run_datetime, horizon, variable
)
