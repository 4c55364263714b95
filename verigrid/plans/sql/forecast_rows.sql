-- The rows of both models in common units, copies included.
SELECT model, run_datetime, forecast_date, latitude, longitude,
    CASE WHEN isfinite(precipitation) AND isfinite(multiplier) THEN precipitation * multiplier END
        AS precipitation,
    CASE WHEN isfinite(temperature_minimum) THEN temperature_minimum END AS temperature_minimum,
    CASE WHEN isfinite(temperature_maximum) THEN temperature_maximum END AS temperature_maximum
FROM (
    SELECT 'GFS' AS model, 1::DOUBLE AS multiplier, * FROM gfs_forecast
    UNION ALL BY NAME
    SELECT 'ECMWF' AS model, precipitation_unit_multiplier AS multiplier, * FROM ecmwf_forecast
)
