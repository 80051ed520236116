WITH @current_flights@
SELECT DISTINCT ON (l.src_file, l.src_line)
    TRY_CAST(TRY_CAST(o.year AS DOUBLE) AS INTEGER) AS year,
    TRY_CAST(TRY_CAST(o.month AS DOUBLE) AS INTEGER) AS month,
    l.fl_date, l.unique_carrier, l.fl_num, l.origin, l.carrier, l.airline_id,
    l.origin_airport_id, l.dest_airport_id, l.dest, l.origin_city_name, l.dest_city_name,
    l.dep_time_blk, l.dep_delay_new, l.dep_del15, l.arr_delay_new, l.arr_del15,
    l.carrier_delay, l.weather_delay, l.nas_delay, l.security_delay, l.late_aircraft_delay,
    l.src_file, l.src_line
FROM typed_lines l
JOIN (SELECT DISTINCT src_file, src_line, year, month FROM ontime) o USING (src_file, src_line)
WHERE l.fl_date IS NOT NULL
