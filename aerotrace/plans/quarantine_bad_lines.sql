WITH @parsed_lines@
SELECT DISTINCT src_file, src_line,
    CASE WHEN arr_time_blk IS NULL THEN 'short_line' ELSE 'bad_date' END AS reason
FROM parsed_lines
WHERE arr_time_blk IS NULL OR flight_date IS NULL
