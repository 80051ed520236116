-- Fragment: the latest line of every flight with its scheduled times in minutes since 1970.
latest AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(fl_date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(fl_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} 12:00:00 AM')
                THEN CAST(try_strptime(split_part(fl_date, ' ', 1), '%m/%d/%Y') AS DATE)
        END AS day
    FROM ontime
    WHERE year IS DISTINCT FROM 'YEAR' AND arr_time_blk IS NOT NULL
    QUALIFY day IS NOT NULL AND row_number() OVER (
        PARTITION BY day, unique_carrier, fl_num, origin ORDER BY src_file DESC, src_line DESC) = 1
),
timed AS (
    SELECT day, unique_carrier, TRY_CAST(TRY_CAST(fl_num AS DOUBLE) AS INTEGER) AS fl_num, origin, dest, tail_num,
        datediff('day', DATE '1970-01-01', day) * 1440 AS midnight,
        midnight + TRY_CAST(left(crs_dep_time, 2) AS INT) * 60 + TRY_CAST(right(crs_dep_time, 2) AS INT) AS departs,
        midnight + TRY_CAST(left(crs_arr_time, 2) AS INT) * 60 + TRY_CAST(right(crs_arr_time, 2) AS INT)
            + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END AS arrives,
        TRY_CAST(dep_delay AS DOUBLE) AS dep_delay,
        TRY_CAST(arr_delay AS DOUBLE) AS arr_delay
    FROM latest
)
