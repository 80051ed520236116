WITH @airport_states@
SELECT airport_code, airport_name, latitude, longitude, region_id, state FROM airport_states
