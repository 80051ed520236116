WITH @current_flights@
SELECT dep_time_blk, month_index, count(*) AS flights
FROM study_flights GROUP BY dep_time_blk, month_index
