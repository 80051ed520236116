WITH fingerprints AS (
    SELECT file_name, md5(string_agg(line_no || ':' || line, chr(10) ORDER BY line_no)) AS print
    FROM ontime_lines GROUP BY file_name
),
wanted AS (
    SELECT min(file_name) AS file_name FROM fingerprints GROUP BY print
),
fields AS (
    SELECT file_name AS src_file, line_no AS src_line,
        [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS f
    FROM ontime_lines JOIN wanted USING (file_name)
    WHERE trim(line) <> ''
),
dated AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f[6], '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(f[6], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} 12:00:00 AM')
                THEN CAST(try_strptime(split_part(f[6], ' ', 1), '%m/%d/%Y') AS DATE)
        END AS fl_date
    FROM fields WHERE f[1] <> 'YEAR' AND len(f) = 49
),
typed AS (
    SELECT fl_date, f[7] AS unique_carrier, TRY_CAST(TRY_CAST(f[11] AS DOUBLE) AS INT) AS fl_num, f[13] AS origin,
        nullif(f[9], 'NULL') AS carrier, TRY_CAST(TRY_CAST(f[8] AS DOUBLE) AS INT) AS airline_id,
        TRY_CAST(TRY_CAST(f[12] AS DOUBLE) AS INT) AS origin_airport_id,
        TRY_CAST(TRY_CAST(f[16] AS DOUBLE) AS INT) AS dest_airport_id, f[17] AS dest,
        f[14] AS origin_city_name, f[18] AS dest_city_name, f[25] AS dep_time_blk,
        TRY_CAST(f[23] AS DOUBLE) AS dep_delay_new, TRY_CAST(TRY_CAST(f[24] AS DOUBLE) AS INT) AS dep_del15,
        TRY_CAST(f[33] AS DOUBLE) AS arr_delay_new, TRY_CAST(TRY_CAST(f[34] AS DOUBLE) AS INT) AS arr_del15,
        TRY_CAST(TRY_CAST(f[45] AS DOUBLE) AS INT) AS carrier_delay,
        TRY_CAST(TRY_CAST(f[46] AS DOUBLE) AS INT) AS weather_delay,
        TRY_CAST(TRY_CAST(f[47] AS DOUBLE) AS INT) AS nas_delay,
        TRY_CAST(TRY_CAST(f[48] AS DOUBLE) AS INT) AS security_delay,
        TRY_CAST(TRY_CAST(f[49] AS DOUBLE) AS INT) AS late_aircraft_delay, src_file, src_line
    FROM dated WHERE fl_date IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY fl_date, unique_carrier, fl_num, origin) AS reports
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY fl_date, unique_carrier, fl_num, origin ORDER BY src_file DESC, src_line DESC) = 1
