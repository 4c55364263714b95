WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM station_distances WHERE distance_m <= 2000),
reached AS (
    SELECT station, station AS member FROM load_station_registry
    UNION
    SELECT reached.station, neighbour FROM reached JOIN links ON links.station = member
)
SELECT station, min(member) AS group_station, count(*) AS group_size
FROM reached
GROUP BY station
