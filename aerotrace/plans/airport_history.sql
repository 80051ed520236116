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
ends AS (
    SELECT CAST(CAST(origin_airport_id AS DOUBLE) AS INT) AS airport_id, day, src_file, src_line, 1 AS departing,
        origin AS code, origin_city_name AS city, origin_state_abr AS state FROM latest
    UNION ALL
    SELECT CAST(CAST(dest_airport_id AS DOUBLE) AS INT), day, src_file, src_line, 0,
        dest, dest_city_name, dest_state_abr FROM latest
),
days AS (
    SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY day) AS place FROM (
        SELECT * FROM ends QUALIFY row_number() OVER (
            PARTITION BY airport_id, day ORDER BY src_file DESC, src_line DESC, departing DESC) = 1)
),
runs AS (
    -- Within a run of equal details both numberings rise together.
    SELECT *, place - row_number() OVER (PARTITION BY airport_id, code, city, state ORDER BY day) AS run FROM days
),
versions AS (
    SELECT airport_id, code, city, state, min(day) AS valid_from FROM runs GROUP BY airport_id, code, city, state, run
)
SELECT airport_id, CAST(row_number() OVER w AS INT) AS version, code, city, state, valid_from,
    CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to
FROM versions WINDOW w AS (PARTITION BY airport_id ORDER BY valid_from)
