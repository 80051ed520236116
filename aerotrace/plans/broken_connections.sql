WITH latest AS (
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
    SELECT day, origin, dest,
        datediff('day', DATE '1970-01-01', day) * 1440
            + CAST(left(crs_dep_time, 2) AS INT) * 60 + CAST(right(crs_dep_time, 2) AS INT) AS departs,
        datediff('day', DATE '1970-01-01', day) * 1440
            + CAST(left(crs_arr_time, 2) AS INT) * 60 + CAST(right(crs_arr_time, 2) AS INT)
            + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END AS arrives,
        TRY_CAST(dep_delay AS DOUBLE) AS dep_delay,
        TRY_CAST(arr_delay AS DOUBLE) AS arr_delay
    FROM latest
)
SELECT b.origin AS airport, CAST(date_trunc('month', b.day) AS DATE) AS month,
    count(*) AS connections,
    count(*) FILTER (WHERE a.arr_delay IS NULL OR b.dep_delay IS NULL
        OR a.arrives + a.arr_delay > b.departs + b.dep_delay) AS broken,
    broken / connections AS broken_share
FROM timed a JOIN timed b
    ON a.dest = b.origin AND b.dest <> a.origin AND b.departs BETWEEN a.arrives + 45 AND a.arrives + 180
GROUP BY ALL
