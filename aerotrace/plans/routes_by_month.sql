WITH @current_flights@
SELECT least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b,
       month_index, count(*) AS flights
FROM study_flights GROUP BY ALL
