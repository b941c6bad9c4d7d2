SELECT s.race_id, s.driver_id, stop_no, coalesce(date_key, -1) AS date_key,
       coalesce(race_key, -1) AS race_key, coalesce(circuit_key, -1) AS circuit_key,
       coalesce(if(year(race_date) >= 1900, driver_key, NULL), -1) AS driver_key,
       coalesce(if(year(race_date) >= 1900, constructor_key, NULL), -1) AS constructor_key,
       lap, time_of_day, duration_ms, if(duration_ms > 60000, 1, 0) AS is_outlier
FROM distinct_stops s
LEFT JOIN lowest_teams USING (race_id, driver_id)
LEFT JOIN race_members USING (race_id)
LEFT JOIN circuit_members USING (circuit_id)
LEFT JOIN driver_members USING (driver_id)
LEFT JOIN team_members USING (constructor_id)
