-- The edges of the country's rings, each from its southern to its northern end.
WITH rings AS (
    SELECT region_id, [v FOR v IN ring IF isfinite(v.lon) AND isfinite(v.lat)] AS ring
    FROM (
        SELECT region_id, unnest(flatten(polygons)) AS ring
        FROM regions
        WHERE admin_name = 'United States of America'
    )
)
SELECT region_id, IF(a.lat <= b.lat, a.lon, b.lon) AS x1, least(a.lat, b.lat) AS y1,
    IF(a.lat <= b.lat, b.lon, a.lon) AS x2, greatest(a.lat, b.lat) AS y2
FROM (SELECT region_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings)
