WITH @parsed_lines@,
per_file AS (
    SELECT src_file, count(*) AS lines,
        count(*) FILTER (WHERE year = 'YEAR') AS header_lines,
        count(*) - count(DISTINCT src_line) AS repeated_lines
    FROM ontime GROUP BY src_file
),
body AS (
    SELECT DISTINCT ON (src_file, src_line) * FROM parsed_lines
),
checks AS (
    SELECT src_file,
        count(*) FILTER (WHERE arr_time_blk IS NULL) AS short_lines,
        count(*) FILTER (WHERE year(flight_date) * 12 + month(flight_date)
            < CAST(substr(src_file, 5, 4) AS INTEGER) * 12 + CAST(substr(src_file, 10, 2) AS INTEGER)) AS late_lines,
        count(*) FILTER (WHERE carrier IN ('NULL', '')) AS missing_carrier_lines,
        min(flight_date) AS first_date,
        max(flight_date) AS last_date
    FROM body GROUP BY src_file
)
SELECT p.src_file, p.lines, p.header_lines, p.repeated_lines,
    coalesce(c.short_lines, 0) AS short_lines,
    coalesce(c.late_lines, 0) AS late_lines,
    coalesce(c.missing_carrier_lines, 0) AS missing_carrier_lines,
    c.first_date, c.last_date
FROM per_file p LEFT JOIN checks c USING (src_file)
