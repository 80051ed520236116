WITH @current_flights@
SELECT DISTINCT dest AS airport FROM flights
WHERE dest NOT IN (SELECT origin FROM flights WHERE origin IS NOT NULL)
