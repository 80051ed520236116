WITH @current_flights@
SELECT DISTINCT origin AS airport FROM flights
WHERE origin NOT IN (SELECT dest FROM flights WHERE dest IS NOT NULL)
