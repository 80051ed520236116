WITH @current_flights@,
a AS (
    SELECT carrier,
        count(*) AS flights,
        count(*) FILTER (WHERE dep_del15 = 1) AS delayed,
        count(*) FILTER (WHERE dep_del15 = 0) AS on_time,
        count(*) FILTER (WHERE dep_del15 IS NULL) AS unknown,
        CAST(coalesce(sum(nas_delay) FILTER (WHERE nas_delay > 0), 0) AS BIGINT) AS nas_minutes,
        CAST(coalesce(sum(carrier_delay) FILTER (WHERE carrier_delay > 0), 0) AS BIGINT) AS carrier_minutes,
        CAST(coalesce(sum(security_delay) FILTER (WHERE security_delay > 0), 0) AS BIGINT) AS security_minutes,
        CAST(coalesce(sum(weather_delay) FILTER (WHERE weather_delay > 0), 0) AS BIGINT) AS weather_minutes,
        CAST(coalesce(sum(late_aircraft_delay) FILTER (WHERE late_aircraft_delay > 0), 0) AS BIGINT) AS late_aircraft_minutes
    FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
)
SELECT carrier, flights, delayed, on_time, unknown,
    CASE WHEN delayed + on_time > 0 THEN delayed / (delayed + on_time) END AS delay_rate,
    nas_minutes, carrier_minutes, security_minutes, weather_minutes, late_aircraft_minutes
FROM a
