-- All pairs of listed positions, by the haversine formula.
WITH places AS (
    SELECT airport_code AS code, radians(latitude) AS lat, radians(longitude) AS lon
    FROM airports WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
pairs AS (
    SELECT a.code, b.code AS near,
        min(2 * 6371.009 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
            + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS km
    FROM places a JOIN places b ON a.code <> b.code
    GROUP BY ALL
)
SELECT code AS airport_code, CAST(row_number() OVER nearest AS INTEGER) AS rank, near AS near_code, km AS distance_km
FROM pairs
WINDOW nearest AS (PARTITION BY code ORDER BY km, near)
QUALIFY rank <= 5
