WITH @current_flights@,
ends AS (
    SELECT origin AS airport, 1 AS dep, 0 AS arr FROM flights
    UNION ALL
    SELECT dest, 0, 1 FROM flights
),
totals AS (
    SELECT airport, CAST(sum(dep) AS BIGINT) AS origin_count, CAST(sum(arr) AS BIGINT) AS dest_count,
           CAST(count(*) AS BIGINT) AS total_flights
    FROM ends GROUP BY airport
)
SELECT t.airport, a.airport_name, a.city, a.latitude, a.longitude,
       t.origin_count, t.dest_count, t.total_flights
FROM totals t JOIN airports a ON a.airport_code = t.airport
