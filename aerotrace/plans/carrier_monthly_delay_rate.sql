WITH @current_flights@
SELECT carrier, month_index, count(*) AS flights,
    count(*) FILTER (WHERE dep_del15 = 1) AS delayed,
    count(*) FILTER (WHERE dep_del15 = 0) AS on_time,
    count(*) FILTER (WHERE dep_del15 IS NULL) AS unknown,
    CASE WHEN count(dep_del15) > 0
         THEN count(*) FILTER (WHERE dep_del15 = 1) / count(dep_del15) END AS delay_rate
FROM study_flights WHERE carrier IS NOT NULL
GROUP BY carrier, month_index
