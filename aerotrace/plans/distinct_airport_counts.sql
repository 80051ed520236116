WITH @current_flights@
SELECT
    (SELECT count(DISTINCT origin) FROM flights) AS origins,
    (SELECT count(DISTINCT dest) FROM flights) AS dests,
    (SELECT count(DISTINCT code) FROM (SELECT origin AS code FROM flights UNION SELECT dest FROM flights)) AS airports,
    (SELECT count(*) FROM (SELECT DISTINCT origin, dest FROM flights)) AS routes
