WITH @current_flights@
SELECT carrier, count(*) AS not_delay_count
FROM flights WHERE carrier IS NOT NULL AND dep_del15 = 0 GROUP BY carrier
