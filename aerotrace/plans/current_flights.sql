WITH @current_flights@
SELECT fl_date, unique_carrier, fl_num, origin, carrier, airline_id, origin_airport_id,
    dest_airport_id, dest, origin_city_name, dest_city_name, dep_time_blk, dep_delay_new,
    dep_del15, arr_delay_new, arr_del15, carrier_delay, weather_delay, nas_delay,
    security_delay, late_aircraft_delay, src_file, src_line
FROM flights
