WITH @current_flights@,
ends AS (
    SELECT origin_city_name AS city, month_index, 1 AS dep, 0 AS arr FROM study_flights
    UNION ALL
    SELECT dest_city_name, month_index, 0, 1 FROM study_flights
),
cells AS (
    SELECT city, month_index, CAST(count(*) AS BIGINT) AS movements
    FROM ends GROUP BY city, month_index HAVING sum(dep) >= 1 AND sum(arr) >= 1
)
SELECT month_index, city, movements FROM cells
QUALIFY movements = max(movements) OVER (PARTITION BY month_index)
