WITH @current_flights@
SELECT origin AS src, dest AS dst, count(*) AS weight FROM flights GROUP BY origin, dest
