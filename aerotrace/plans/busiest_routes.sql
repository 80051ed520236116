WITH @current_flights@,
codes AS (
    SELECT origin_airport_id, dest_airport_id, origin, dest, count(*) AS n
    FROM flights GROUP BY ALL
)
SELECT origin_airport_id, dest_airport_id, origin, dest,
    CAST(sum(n) OVER (PARTITION BY origin_airport_id, dest_airport_id) AS BIGINT) AS flights
FROM codes
ORDER BY flights DESC, origin_airport_id, dest_airport_id, origin, dest
