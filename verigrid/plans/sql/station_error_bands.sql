WITH errors AS (
    SELECT model, run_datetime, horizon, variable, round(forecast - observed, 6) AS error,
        IF(variable = 'tmax', 10, 10 * greatest(1, round_even(
            max(abs(error)) OVER (PARTITION BY model, run_datetime, horizon, variable) / 10, 0
        )))::BIGINT AS scale_end
    FROM mercator_support_points
),
passed AS (
    SELECT *, [
        level FOR level IN generate_series(-scale_end, scale_end, IF(variable = 'tmax', 1, 10))
        IF level <= error
    ] AS levels
    FROM errors
)
SELECT model, run_datetime, horizon, variable, len(levels)::INT AS band,
    scale_end::DOUBLE AS error_limit, levels[-1]::DOUBLE AS lower_level, count(*) AS n_stations
FROM passed
GROUP BY ALL
