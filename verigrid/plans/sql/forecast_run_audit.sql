WITH spans AS (
    SELECT model, min(run_datetime) AS first_run, max(run_datetime) AS last_run
    FROM forecast_rows
    GROUP BY model
),
due AS (
    SELECT model, run_datetime FROM forecast_rows
    UNION
    SELECT model, midnight
    FROM spans, generate_series(first_run::DATE::TIMESTAMP, last_run, INTERVAL 1 DAY) t(midnight)
    WHERE midnight >= first_run
),
cells AS (SELECT *, count(*) AS n_copies FROM forecast_rows GROUP BY ALL)
SELECT model, run_datetime, coalesce(sum(n_copies), 0)::BIGINT AS n_rows,
    count(DISTINCT forecast_date) AS n_dates, count(DISTINCT latitude) AS n_latitudes,
    count(DISTINCT longitude) AS n_longitudes, count(n_copies) AS n_cells,
    n_rows - n_cells AS n_repeated, n_dates * n_latitudes * n_longitudes - n_cells AS n_absent,
    n_cells - count(precipitation + temperature_minimum + temperature_maximum) AS n_incomplete
FROM due
LEFT JOIN cells USING (model, run_datetime)
GROUP BY model, run_datetime
