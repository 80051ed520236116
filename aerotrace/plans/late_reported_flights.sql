WITH @current_flights@,
firsts AS (
    SELECT fl_date, unique_carrier, fl_num, origin, min(src_file) AS first_src_file
    FROM typed_lines WHERE fl_date IS NOT NULL
    GROUP BY fl_date, unique_carrier, fl_num, origin
)
SELECT fl_date, unique_carrier, fl_num, origin, first_src_file,
    CAST(CAST(substr(first_src_file, 5, 4) AS INTEGER) * 12 + CAST(substr(first_src_file, 10, 2) AS INTEGER)
        - (year(fl_date) * 12 + month(fl_date)) AS INTEGER) AS months_late
FROM firsts
WHERE CAST(substr(first_src_file, 5, 4) AS INTEGER) * 12 + CAST(substr(first_src_file, 10, 2) AS INTEGER)
    > year(fl_date) * 12 + month(fl_date)
