WITH @current_flights@,
b AS (
    SELECT dep_time_blk, month_index, count(*) AS flights
    FROM study_flights GROUP BY dep_time_blk, month_index
)
SELECT month_index, dep_time_blk, flights FROM b
QUALIFY flights = max(flights) OVER (PARTITION BY month_index)
