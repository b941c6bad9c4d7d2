WITH known AS (
    SELECT load_no, kind, member_id FROM first_arrivals JOIN two_loads ON since < sees_before
), events AS (
    SELECT 'results' AS measure_group, result_id AS row_id, race_id, driver_id, constructor_id,
           coalesce(points, 0) AS scored, finish_position AS place, arrived_at
    FROM results SEMI JOIN statuses USING (status_id)
    UNION ALL BY NAME
    SELECT 'qualifying' AS measure_group, qualify_id AS row_id, race_id, driver_id, constructor_id,
           quali_position AS place, arrived_at
    FROM qualifying
    UNION ALL BY NAME
    SELECT 'laps' AS measure_group, lap AS row_id, race_id, driver_id, lap_position AS place,
           coalesce(time_ms, 0) AS ms, arrived_at
    FROM distinct_laps
    UNION ALL BY NAME
    SELECT 'stops' AS measure_group, stop_no AS row_id, race_id, driver_id,
           coalesce(duration_ms, 0) AS ms, arrived_at
    FROM distinct_stops
    UNION ALL BY NAME
    SELECT 'standings' AS measure_group, standing_id AS row_id, race_id, driver_id,
           points AS running_points, standing_position AS place, arrived_at
    FROM standings
), placed AS (
    SELECT e.*, l.load_no, season, circuit_id,
           if(measure_group = 'stops', t.constructor_id, e.constructor_id) AS team
    FROM events e
    JOIN two_loads l ON e.arrived_at < sees_before
    JOIN races r ON r.race_id = e.race_id AND r.arrived_at < sees_before
    LEFT JOIN (SELECT load_no, race_id, driver_id, min(constructor_id) AS constructor_id
               FROM results JOIN two_loads ON arrived_at < sees_before GROUP BY ALL) t
        ON t.load_no = l.load_no AND t.race_id = e.race_id AND t.driver_id = e.driver_id
    WHERE year(race_date) BETWEEN 1950 AND 2024
), facts AS (
    SELECT p.*, count(*) OVER (PARTITION BY measure_group, row_id, race_id, driver_id, team) AS runs
    FROM placed p
    JOIN known d ON d.load_no = p.load_no AND d.kind = 'driver' AND d.member_id = driver_id
    LEFT JOIN known c ON c.load_no = p.load_no AND c.kind = 'circuit' AND c.member_id = circuit_id
    LEFT JOIN known t ON t.load_no = p.load_no AND t.kind = 'constructor' AND t.member_id = team
    WHERE measure_group = 'standings'
        OR c.kind IS NOT NULL AND (measure_group = 'laps' OR t.kind IS NOT NULL)
)
SELECT measure_group, season, count(*) AS fact_rows, sum(ms)::BIGINT AS total_ms,
       coalesce(sum(scored), max(running_points))::DECIMAL(18, 2) AS points,
       min(place) AS best_position, if(min(fewest_runs) = 1, 2, 1) AS changed_in
FROM (SELECT *, min(runs) OVER (PARTITION BY measure_group, season) AS fewest_runs FROM facts)
WHERE load_no = 2
GROUP BY measure_group, season
