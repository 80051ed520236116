WITH @current_flights@,
a AS (
    SELECT origin AS airport, count(*) FILTER (WHERE dep_del15 = 1) AS delayed,
           count(*) AS departures, count(dep_del15) AS known
    FROM flights GROUP BY origin
)
SELECT airport, delayed / departures AS delay_rate, delayed, departures
FROM a WHERE known >= 1
ORDER BY delay_rate DESC, airport
