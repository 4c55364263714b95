-- The stations of the CSV export that lie inside a state.
SELECT station, region_id, longitude, latitude
FROM (
    SELECT *, (x2 - x1) * (latitude - y1) - (longitude - x1) * (y2 - y1) AS side
    FROM exported_positions
    JOIN state_edges ON latitude BETWEEN y1 AND y2
)
GROUP BY station, region_id, longitude, latitude
HAVING count(*) FILTER (side > 0 AND latitude < y2) % 2 = 1
    AND NOT bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
