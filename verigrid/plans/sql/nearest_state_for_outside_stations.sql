SELECT station, region_id,
    round(sqrt(pow(longitude - x1 - along * dx, 2) + pow(latitude - y1 - along * dy, 2)), 9)
        AS distance_degrees
FROM (
    SELECT *, x2 - x1 AS dx, y2 - y1 AS dy,
        IF(dx = 0 AND dy = 0, 0, greatest(0, least(1,
            ((longitude - x1) * dx + (latitude - y1) * dy) / (dx * dx + dy * dy)
        ))) AS along
    FROM load_station_registry
    JOIN state_edges ON station NOT IN (SELECT station FROM stations_in_states)
)
QUALIFY row_number() OVER (PARTITION BY station ORDER BY distance_degrees, region_id) = 1
