WITH named AS (
    SELECT role, race_id, time_ms,
           if(year(race_date) >= 1900 AND driver_key IS NOT NULL, driver_id, -1) AS driver_id,
           if(year(race_date) >= 1900 AND constructor_key IS NOT NULL, constructor_id, -1) AS team_id
    FROM notable_results
    JOIN races USING (race_id)
    LEFT JOIN driver_members USING (driver_id)
    LEFT JOIN team_members USING (constructor_id)
), field AS (
    SELECT race_id, count(*) AS entrants, max(laps) AS race_laps,
           count(*) FILTER (presumed_group LIKE 'Finished%') AS classified
    FROM results LEFT JOIN status_members USING (status_id)
    GROUP BY race_id
)
SELECT r.race_id,
       coalesce(strftime(fp1_date, '%Y%m%d')::INT, -1) AS fp1_date_key,
       coalesce(strftime(quali_date, '%Y%m%d')::INT, -1) AS quali_date_key,
       coalesce(strftime(sprint_date, '%Y%m%d')::INT, -1) AS sprint_date_key,
       coalesce(strftime(race_date, '%Y%m%d')::INT, -1) AS race_date_key,
       coalesce(w.driver_id, -1) AS winner_driver_id,
       coalesce(w.team_id, -1) AS winner_constructor_id,
       coalesce(p.driver_id, -1) AS pole_driver_id, coalesce(f.driver_id, -1) AS fastest_driver_id,
       entrants, classified, entrants - classified AS dnfs, race_laps,
       w.time_ms AS winner_time_ms, u.time_ms::BIGINT - w.time_ms AS margin_ms,
       (SELECT min(best_lap_ms) FROM timed_qualifying q
        WHERE q.race_id = r.race_id AND quali_position = 1) AS pole_lap_ms,
       (SELECT nullif(count(*), 0) FROM distinct_stops s WHERE s.race_id = r.race_id) AS stop_count,
       (race_date - fp1_date)::INT AS days_fp1_to_race,
       (p.driver_id = w.driver_id)::INT AS pole_converted
FROM races r
LEFT JOIN field ON field.race_id = r.race_id
LEFT JOIN named w ON w.race_id = r.race_id AND w.role = 'winner'
LEFT JOIN named u ON u.race_id = r.race_id AND u.role = 'runner_up'
LEFT JOIN named p ON p.race_id = r.race_id AND p.role = 'pole'
LEFT JOIN named f ON f.race_id = r.race_id AND f.role = 'fastest'
