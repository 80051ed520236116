WITH @current_flights@,
a AS (
    SELECT origin, dest, count(*) FILTER (WHERE arr_del15 = 1) AS delay_count,
           count(arr_del15) AS flights
    FROM flights GROUP BY origin, dest
)
SELECT origin, dest, delay_count / flights AS delay_rate, delay_count, flights
FROM a WHERE delay_count >= 1
ORDER BY delay_rate DESC, origin, dest
