WITH places AS (
    SELECT DISTINCT station, unnest(['y', 'x']) AS axis, unnest([latitude, longitude]) AS own
    FROM stations_in_states
),
axes AS (
    SELECT DISTINCT model, run_datetime, unnest(['y', 'x']) AS axis,
        unnest([latitude, longitude]) AS node
    FROM forecast_archive
),
brackets AS (
    SELECT model, run_datetime, station, axis, own,
        max(node) FILTER (node <= own) AS low, min(node) FILTER (node >= own) AS high
    FROM places
    JOIN axes USING (axis)
    GROUP BY ALL
),
weights AS (
    SELECT model, run_datetime, station, axis, node,
        IF(low < high, 1 - abs(node - own) / (high - low), 1) AS weight
    FROM (SELECT *, unnest(list_distinct([low, high])) AS node FROM brackets)
),
corners AS (
    SELECT model, run_datetime, station, y.node AS latitude, x.node AS longitude,
        y.weight * x.weight AS weight
    FROM weights y
    JOIN weights x USING (model, run_datetime, station)
    WHERE y.axis = 'y' AND x.axis = 'x'
)
SELECT model, run_datetime, forecast_date, station,
    IF(count(temperature_maximum) = count(*), sum(weight * temperature_maximum) - 273.15, NULL)
        AS model_tmax,
    IF(count(precipitation) = count(*), sum(weight * precipitation), NULL) AS model_precipitation
FROM corners
JOIN (SELECT DISTINCT model, run_datetime, forecast_date FROM forecast_archive)
    USING (model, run_datetime)
LEFT JOIN forecast_archive USING (model, run_datetime, forecast_date, latitude, longitude)
GROUP BY ALL
