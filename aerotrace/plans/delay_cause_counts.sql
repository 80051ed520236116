WITH @current_flights@,
c AS (
    SELECT carrier,
        count(*) FILTER (WHERE nas_delay > 0) AS nas,
        count(*) FILTER (WHERE carrier_delay > 0) AS car,
        count(*) FILTER (WHERE security_delay > 0) AS sec,
        count(*) FILTER (WHERE weather_delay > 0) AS wea,
        count(*) FILTER (WHERE late_aircraft_delay > 0) AS lat
    FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
),
m AS (
    SELECT carrier,
        CASE WHEN nas > 0 AND car > 0 THEN nas END AS nas_delay_count,
        CASE WHEN nas > 0 AND car > 0 THEN car END AS carrier_delay_count,
        CASE WHEN sec > 0 THEN sec END AS security_delay_count,
        CASE WHEN wea > 0 THEN wea END AS weather_delay_count,
        CASE WHEN lat > 0 THEN lat END AS late_aircraft_delay_count
    FROM c
)
SELECT * FROM m
WHERE coalesce(nas_delay_count, carrier_delay_count, security_delay_count,
               weather_delay_count, late_aircraft_delay_count) IS NOT NULL
