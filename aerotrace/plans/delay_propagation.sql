-- Every flight is paired with each later one of its chain.
WITH @timed_flights@,
ordered AS (
    SELECT *, row_number() OVER aircraft AS place,
        CASE WHEN lag(dest) OVER aircraft = origin AND departs - lag(arrives) OVER aircraft BETWEEN 0 AND 720
            THEN 0 ELSE 1 END AS starts,
        least(lag(arr_delay) OVER aircraft, dep_delay) AS link
    FROM timed
    WHERE tail_num <> '' AND departs IS NOT NULL AND arrives IS NOT NULL
        AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
    WINDOW aircraft AS (PARTITION BY tail_num ORDER BY departs, unique_carrier, fl_num, origin)
),
chained AS (
    SELECT *, sum(starts) OVER (PARTITION BY tail_num ORDER BY place) AS chain FROM ordered
),
handed AS (
    SELECT a.tail_num, a.place, greatest(0, min(b.link) OVER (
        PARTITION BY a.tail_num, a.place ORDER BY b.place)) AS minutes
    FROM chained a JOIN chained b ON a.tail_num = b.tail_num AND a.chain = b.chain AND b.place > a.place
),
sums AS (
    SELECT tail_num, place, sum(minutes) AS minutes, count(*) FILTER (WHERE minutes > 0) AS hit
    FROM handed GROUP BY ALL
)
SELECT day AS fl_date, unique_carrier, fl_num, origin,
    CAST(coalesce(minutes, 0) AS DOUBLE) AS handed_on, CAST(coalesce(hit, 0) AS BIGINT) AS flights_hit
FROM chained LEFT JOIN sums USING (tail_num, place)
