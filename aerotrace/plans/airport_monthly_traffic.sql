WITH @current_flights@,
ends AS (
    SELECT origin AS airport, month_index, 1 AS dep, 0 AS arr FROM study_flights
    UNION ALL
    SELECT dest, month_index, 0, 1 FROM study_flights
)
SELECT airport, month_index,
       CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(count(*) AS BIGINT) AS movements
FROM ends GROUP BY airport, month_index
