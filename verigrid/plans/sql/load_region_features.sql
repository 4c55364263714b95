WITH features AS (
    SELECT feature_id, CASE WHEN json_valid(feature_json) THEN feature_json::JSON END AS feature
    FROM region_features
),
shapes AS (
    SELECT *, TRY_CAST(CASE feature ->> '$.geometry.type'
        WHEN 'Polygon' THEN json_array(json_extract(feature, '$.geometry.coordinates'))
        WHEN 'MultiPolygon' THEN json_extract(feature, '$.geometry.coordinates')
    END AS DOUBLE[][][][]) AS shape
    FROM features
),
accepted AS (
    SELECT *
    FROM shapes
    WHERE list_bool_and([coalesce(len(rings) > 0, false) FOR rings IN shape])
        AND list_bool_and([
            coalesce(len(ring) >= 4 AND ring[1][:2] = ring[-1][:2], false) FOR ring IN flatten(shape)
        ])
        AND list_bool_and([
            coalesce(abs(p[1]) <= 180 AND abs(p[2]) <= 90, false) FOR p IN flatten(flatten(shape))
        ])
),
properties AS (
    SELECT feature_id, feature ->> '$.properties.admin' AS admin_name,
        feature ->> '$.properties.name' AS region_name, feature ->> '$.properties.name_en' AS name_en
    FROM accepted
),
polygons AS (
    SELECT feature_id, generate_subscripts(shape, 1)::INT - 1 AS polygon_no, unnest(shape) AS part
    FROM accepted
),
rings AS (
    SELECT feature_id, polygon_no, generate_subscripts(part, 1)::INT - 1 AS ring_no,
        unnest(part) AS ring
    FROM polygons
)
SELECT feature_id, polygon_no, ring_no, generate_subscripts(ring, 1)::INT - 1 AS vertex_no,
    unnest(ring)[1] AS lon, unnest(ring)[2] AS lat, admin_name, region_name, name_en
FROM rings
JOIN properties USING (feature_id)
