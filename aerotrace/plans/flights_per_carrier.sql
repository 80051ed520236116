WITH @current_flights@
SELECT carrier, count(*) AS flights FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
