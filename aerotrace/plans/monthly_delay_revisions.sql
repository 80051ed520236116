-- What was known is worked out anew for every month of files.
WITH lines AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(fl_date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(fl_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} 12:00:00 AM')
                THEN CAST(try_strptime(split_part(fl_date, ' ', 1), '%m/%d/%Y') AS DATE)
        END AS day,
        CAST(date_trunc('month', day) AS DATE) AS flight_month,
        CAST(replace(src_file[5:11], '_', '-') || '-01' AS DATE) AS file_month
    FROM ontime
    WHERE year IS DISTINCT FROM 'YEAR' AND arr_time_blk IS NOT NULL AND day IS NOT NULL
),
reports AS (SELECT DISTINCT flight_month, file_month AS as_of FROM lines),
published AS (
    SELECT r.flight_month, r.as_of, TRY_CAST(l.arr_del15 AS DOUBLE) AS late_flag
    FROM reports r JOIN lines l ON l.flight_month = r.flight_month AND l.file_month <= r.as_of
    QUALIFY row_number() OVER (
        PARTITION BY r.flight_month, r.as_of, day, unique_carrier, TRY_CAST(fl_num AS DOUBLE), origin
        ORDER BY src_file DESC, src_line DESC) = 1
)
SELECT flight_month AS month, as_of, count(*) AS flights, count(late_flag) AS known,
    count(*) FILTER (WHERE late_flag = 1) AS late, late / nullif(count(late_flag), 0) AS late_share
FROM published
GROUP BY ALL
