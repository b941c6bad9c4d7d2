SELECT l.race_id, l.driver_id, lap, coalesce(version_no, -1) AS version_no, effective_date, code,
       nationality, time_ms
FROM distinct_laps l
LEFT JOIN races USING (race_id)
LEFT JOIN driver_versions v
    ON v.driver_id = l.driver_id AND race_date BETWEEN effective_date AND expiration_date
