WITH @current_flights@,
ends AS (
    SELECT origin_city_name AS city, month_index, 1 AS dep, 0 AS arr FROM study_flights
    UNION ALL
    SELECT dest_city_name, month_index, 0, 1 FROM study_flights
)
SELECT city, month_index,
       CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(dep) + sum(arr) AS BIGINT) AS movements
FROM ends
GROUP BY city, month_index
HAVING sum(dep) >= 1 AND sum(arr) >= 1
