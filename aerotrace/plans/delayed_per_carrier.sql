WITH @current_flights@
SELECT carrier, count(*) AS delay_count
FROM flights WHERE carrier IS NOT NULL AND dep_del15 = 1 GROUP BY carrier
