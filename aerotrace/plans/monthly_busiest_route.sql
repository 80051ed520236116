WITH @current_flights@,
r AS (
    SELECT least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b,
           month_index, count(*) AS flights
    FROM study_flights GROUP BY ALL
)
SELECT month_index, airport_a, airport_b, flights FROM r
QUALIFY flights = max(flights) OVER (PARTITION BY month_index)
