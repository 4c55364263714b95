SELECT admin_name, count(DISTINCT region_id) AS n_regions,
    min(v.lon) FILTER (NOT isnan(v.lon)) AS west, min(v.lat) FILTER (NOT isnan(v.lat)) AS south,
    max(v.lon) FILTER (NOT isnan(v.lon)) AS east, max(v.lat) FILTER (NOT isnan(v.lat)) AS north
FROM regions
LEFT JOIN (SELECT region_id, unnest(flatten(flatten(polygons))) AS v FROM regions) USING (region_id)
WHERE admin_name IS NOT NULL
GROUP BY admin_name
