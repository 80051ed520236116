-- Fragment: the current version of every flight, typed.
-- Defines the common table expressions `typed_lines` and `flights`.
typed_lines AS (
    SELECT
        CASE
            WHEN regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(fl_date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(fl_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} 12:00:00 AM')
                THEN CAST(try_strptime(split_part(fl_date, ' ', 1), '%m/%d/%Y') AS DATE)
        END AS fl_date,
        unique_carrier,
        TRY_CAST(TRY_CAST(fl_num AS DOUBLE) AS INTEGER) AS fl_num,
        origin,
        CASE WHEN carrier = 'NULL' THEN NULL ELSE carrier END AS carrier,
        TRY_CAST(TRY_CAST(airline_id AS DOUBLE) AS INTEGER) AS airline_id,
        TRY_CAST(TRY_CAST(origin_airport_id AS DOUBLE) AS INTEGER) AS origin_airport_id,
        TRY_CAST(TRY_CAST(dest_airport_id AS DOUBLE) AS INTEGER) AS dest_airport_id,
        dest,
        origin_city_name,
        dest_city_name,
        dep_time_blk,
        TRY_CAST(dep_delay_new AS DOUBLE) AS dep_delay_new,
        TRY_CAST(TRY_CAST(dep_del15 AS DOUBLE) AS INTEGER) AS dep_del15,
        TRY_CAST(arr_delay_new AS DOUBLE) AS arr_delay_new,
        TRY_CAST(TRY_CAST(arr_del15 AS DOUBLE) AS INTEGER) AS arr_del15,
        TRY_CAST(TRY_CAST(carrier_delay AS DOUBLE) AS INTEGER) AS carrier_delay,
        TRY_CAST(TRY_CAST(weather_delay AS DOUBLE) AS INTEGER) AS weather_delay,
        TRY_CAST(TRY_CAST(nas_delay AS DOUBLE) AS INTEGER) AS nas_delay,
        TRY_CAST(TRY_CAST(security_delay AS DOUBLE) AS INTEGER) AS security_delay,
        TRY_CAST(TRY_CAST(late_aircraft_delay AS DOUBLE) AS INTEGER) AS late_aircraft_delay,
        TRY_CAST(arr_delay AS DOUBLE) AS arr_delay,
        src_file,
        src_line
    FROM ontime
    WHERE year IS DISTINCT FROM 'YEAR' AND arr_time_blk IS NOT NULL
),
flights AS (
    SELECT *,
        CAST((year(fl_date) - 2014) * 12 + month(fl_date) AS INTEGER) AS month_index
    FROM typed_lines
    WHERE fl_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fl_date, unique_carrier, fl_num, origin
        ORDER BY src_file DESC, src_line DESC) = 1
),
study_flights AS (
    SELECT * FROM flights WHERE year(fl_date) BETWEEN 2014 AND 2016
)
