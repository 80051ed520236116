WITH parsed AS (
    SELECT region_id, name, postal,
        CASE json_extract_string(geometry, '$.type')
            WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
        END AS polygons
    FROM state_shapes
),
pts AS (
    SELECT *, flatten(flatten(polygons)) AS points FROM parsed
)
SELECT region_id, name, postal, polygons,
    CAST(len(polygons) AS INTEGER) AS parts,
    CAST(list_sum([len(p) - 1 for p in polygons]) AS INTEGER) AS holes,
    list_min([pt[1] for pt in points]) AS min_lon,
    list_min([pt[2] for pt in points]) AS min_lat,
    list_max([pt[1] for pt in points]) AS max_lon,
    list_max([pt[2] for pt in points]) AS max_lat
FROM pts
