-- Fragment: state boundaries as nested lists and each airports row with
-- the region strictly containing it (highest region_id; none on a ring).
shape_regions AS (
    SELECT region_id, name,
        CASE json_extract_string(geometry, '$.type')
            WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
        END AS polygons
    FROM state_shapes
),
located AS (
    SELECT a.airport_code, a.airport_name, a.city, a.country, a.latitude, a.longitude,
        max(r.region_id) AS region_id
    FROM airports a
    LEFT JOIN shape_regions r
      ON a.latitude IS NOT NULL AND a.longitude IS NOT NULL
     AND len(list_filter(r.polygons, lambda part: len(list_filter(range(1, len(part[1])), lambda i: ((part[1][i][2] > a.latitude) != (part[1][i+1][2] > a.latitude)) AND CASE WHEN part[1][i+1][2] > part[1][i][2] THEN (part[1][i+1][1] - part[1][i][1]) * (a.latitude - part[1][i][2]) > (a.longitude - part[1][i][1]) * (part[1][i+1][2] - part[1][i][2]) ELSE (part[1][i+1][1] - part[1][i][1]) * (a.latitude - part[1][i][2]) < (a.longitude - part[1][i][1]) * (part[1][i+1][2] - part[1][i][2]) END)) % 2 = 1 AND NOT (len(list_filter(range(1, len(part[1])), lambda j: (part[1][j+1][1] - part[1][j][1]) * (a.latitude - part[1][j][2]) - (part[1][j+1][2] - part[1][j][2]) * (a.longitude - part[1][j][1]) = 0 AND a.longitude BETWEEN least(part[1][j][1], part[1][j+1][1]) AND greatest(part[1][j][1], part[1][j+1][1]) AND a.latitude BETWEEN least(part[1][j][2], part[1][j+1][2]) AND greatest(part[1][j][2], part[1][j+1][2]))) > 0) AND len(list_filter(part[2:], lambda hole: len(list_filter(range(1, len(hole)), lambda k: ((hole[k][2] > a.latitude) != (hole[k+1][2] > a.latitude)) AND CASE WHEN hole[k+1][2] > hole[k][2] THEN (hole[k+1][1] - hole[k][1]) * (a.latitude - hole[k][2]) > (a.longitude - hole[k][1]) * (hole[k+1][2] - hole[k][2]) ELSE (hole[k+1][1] - hole[k][1]) * (a.latitude - hole[k][2]) < (a.longitude - hole[k][1]) * (hole[k+1][2] - hole[k][2]) END)) % 2 = 1 OR len(list_filter(range(1, len(hole)), lambda m: (hole[m+1][1] - hole[m][1]) * (a.latitude - hole[m][2]) - (hole[m+1][2] - hole[m][2]) * (a.longitude - hole[m][1]) = 0 AND a.longitude BETWEEN least(hole[m][1], hole[m+1][1]) AND greatest(hole[m][1], hole[m+1][1]) AND a.latitude BETWEEN least(hole[m][2], hole[m+1][2]) AND greatest(hole[m][2], hole[m+1][2]))) > 0)) = 0)) > 0
    GROUP BY ALL
),
airport_states AS (
    SELECT l.*, r.name AS state FROM located l LEFT JOIN shape_regions r USING (region_id)
)
