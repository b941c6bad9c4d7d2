SELECT l.race_id, l.driver_id, lap, date_key, race_key, circuit_key, driver_key, constructor_key,
       lap_position, l.time_ms
FROM distinct_laps l
LEFT JOIN first_results USING (race_id, driver_id)
LEFT JOIN race_members USING (race_id)
LEFT JOIN circuit_members USING (circuit_id)
LEFT JOIN driver_members USING (driver_id)
LEFT JOIN team_members USING (constructor_id)
