WITH @current_flights@
SELECT fl_date, count(*) AS flights FROM flights GROUP BY fl_date
