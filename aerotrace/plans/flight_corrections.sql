WITH @current_flights@,
versions AS (
    SELECT DISTINCT ON (src_file, src_line) * FROM typed_lines WHERE fl_date IS NOT NULL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY fl_date, unique_carrier, fl_num, origin ORDER BY src_file, src_line) AS first_rank,
        row_number() OVER (PARTITION BY fl_date, unique_carrier, fl_num, origin ORDER BY src_file DESC, src_line DESC) AS last_rank,
        count(*) OVER (PARTITION BY fl_date, unique_carrier, fl_num, origin) AS versions
    FROM versions
)
SELECT f.fl_date, f.unique_carrier, f.fl_num, f.origin, f.versions,
    f.src_file AS first_src_file, l.src_file AS last_src_file,
    f.arr_delay AS first_arr_delay, l.arr_delay AS last_arr_delay
FROM ranked f JOIN ranked l
  ON f.fl_date = l.fl_date AND f.unique_carrier = l.unique_carrier AND f.fl_num = l.fl_num AND f.origin = l.origin
WHERE f.first_rank = 1 AND l.last_rank = 1 AND f.versions >= 2
