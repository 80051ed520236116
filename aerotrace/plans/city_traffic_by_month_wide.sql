WITH @current_flights@,
ends AS (
    SELECT origin_city_name AS city, month_index, 1 AS dep, 0 AS arr FROM study_flights
    UNION ALL
    SELECT dest_city_name, month_index, 0, 1 FROM study_flights
),
r AS (
    SELECT city, month_index, CAST(count(*) AS BIGINT) AS v
    FROM ends GROUP BY city, month_index HAVING sum(dep) >= 1 AND sum(arr) >= 1
)
SELECT city,
    max(CASE WHEN month_index = 1 THEN v END) AS m1,
    max(CASE WHEN month_index = 2 THEN v END) AS m2,
    max(CASE WHEN month_index = 3 THEN v END) AS m3,
    max(CASE WHEN month_index = 4 THEN v END) AS m4,
    max(CASE WHEN month_index = 5 THEN v END) AS m5,
    max(CASE WHEN month_index = 6 THEN v END) AS m6,
    max(CASE WHEN month_index = 7 THEN v END) AS m7,
    max(CASE WHEN month_index = 8 THEN v END) AS m8,
    max(CASE WHEN month_index = 9 THEN v END) AS m9,
    max(CASE WHEN month_index = 10 THEN v END) AS m10,
    max(CASE WHEN month_index = 11 THEN v END) AS m11,
    max(CASE WHEN month_index = 12 THEN v END) AS m12,
    max(CASE WHEN month_index = 13 THEN v END) AS m13,
    max(CASE WHEN month_index = 14 THEN v END) AS m14,
    max(CASE WHEN month_index = 15 THEN v END) AS m15,
    max(CASE WHEN month_index = 16 THEN v END) AS m16,
    max(CASE WHEN month_index = 17 THEN v END) AS m17,
    max(CASE WHEN month_index = 18 THEN v END) AS m18,
    max(CASE WHEN month_index = 19 THEN v END) AS m19,
    max(CASE WHEN month_index = 20 THEN v END) AS m20,
    max(CASE WHEN month_index = 21 THEN v END) AS m21,
    max(CASE WHEN month_index = 22 THEN v END) AS m22,
    max(CASE WHEN month_index = 23 THEN v END) AS m23,
    max(CASE WHEN month_index = 24 THEN v END) AS m24,
    max(CASE WHEN month_index = 25 THEN v END) AS m25,
    max(CASE WHEN month_index = 26 THEN v END) AS m26,
    max(CASE WHEN month_index = 27 THEN v END) AS m27,
    max(CASE WHEN month_index = 28 THEN v END) AS m28,
    max(CASE WHEN month_index = 29 THEN v END) AS m29,
    max(CASE WHEN month_index = 30 THEN v END) AS m30,
    max(CASE WHEN month_index = 31 THEN v END) AS m31,
    max(CASE WHEN month_index = 32 THEN v END) AS m32,
    max(CASE WHEN month_index = 33 THEN v END) AS m33,
    max(CASE WHEN month_index = 34 THEN v END) AS m34,
    max(CASE WHEN month_index = 35 THEN v END) AS m35,
    max(CASE WHEN month_index = 36 THEN v END) AS m36
FROM r GROUP BY city
