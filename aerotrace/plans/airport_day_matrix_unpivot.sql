WITH @daily_series@
SELECT airport, fl_date, movements FROM series
