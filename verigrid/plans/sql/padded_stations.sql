-- Registry rows with ids padded.
SELECT
    CASE
        WHEN length(station) >= 11 THEN station
        WHEN station[1] IN ('+', '-') THEN station[1] || lpad(station[2:], 10, '0')
        ELSE lpad(station, 11, '0')
    END AS station,
    longitude, latitude
FROM stations
WHERE station IS NOT NULL
