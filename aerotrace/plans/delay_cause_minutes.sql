WITH @current_flights@,
s AS (
    SELECT carrier,
        CAST(sum(nas_delay) FILTER (WHERE nas_delay > 0) AS BIGINT) AS nas_delay_sum,
        CAST(sum(carrier_delay) FILTER (WHERE carrier_delay > 0) AS BIGINT) AS carrier_delay_sum,
        CAST(sum(security_delay) FILTER (WHERE security_delay > 0) AS BIGINT) AS security_delay_sum,
        CAST(sum(weather_delay) FILTER (WHERE weather_delay > 0) AS BIGINT) AS weather_delay_sum,
        CAST(sum(late_aircraft_delay) FILTER (WHERE late_aircraft_delay > 0) AS BIGINT) AS late_aircraft_delay_sum
    FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
)
SELECT * FROM s
WHERE coalesce(nas_delay_sum, carrier_delay_sum, security_delay_sum,
               weather_delay_sum, late_aircraft_delay_sum) IS NOT NULL
