WITH @current_flights@,
ends AS (
    SELECT origin AS airport, fl_date, 1 AS dep, 0 AS arr FROM flights
    UNION ALL
    SELECT dest, fl_date, 0, 1 FROM flights
),
days AS (
    SELECT airport, fl_date, CAST(count(*) AS BIGINT) AS movements
    FROM ends GROUP BY airport, fl_date HAVING sum(dep) >= 1 AND sum(arr) >= 1
)
SELECT fl_date, airport, movements FROM days
QUALIFY movements = max(movements) OVER (PARTITION BY fl_date)
