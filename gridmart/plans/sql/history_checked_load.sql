WITH known AS (
    SELECT load_no, kind, member_id FROM first_arrivals JOIN two_loads ON since < sees_before
), seen_races AS (
    SELECT l.load_no, race_id, race_date, circuit_id IS NOT NULL AND kind IS NULL AS is_held
    FROM races JOIN two_loads l ON arrived_at < sees_before
    LEFT JOIN known c ON c.load_no = l.load_no AND kind = 'circuit' AND member_id = circuit_id
), sent AS (
    SELECT 'fact_race_result' AS table_name, [session, result_id] AS row_id, race_id, driver_id,
           constructor_id, status_id, NULL::INT AS seq_no, arrived_at
    FROM (SELECT 1 AS session, * FROM results
          UNION ALL BY NAME SELECT 2 AS session, * FROM sprint_results)
    UNION ALL SELECT 'fact_qualifying', [qualify_id], race_id, driver_id, constructor_id, NULL,
                     NULL, arrived_at FROM qualifying
    UNION ALL SELECT 'fact_lap_time', [race_id, driver_id, lap], race_id, driver_id, NULL, NULL,
                     lap, arrived_at FROM distinct_laps
    UNION ALL SELECT 'fact_pit_stop', [race_id, driver_id, stop_no], race_id, driver_id, NULL, NULL,
                     stop_no, arrived_at FROM distinct_stops
    UNION ALL SELECT 'fact_driver_standing', [standing_id], race_id, driver_id, NULL, NULL,
                     0, arrived_at FROM standings WHERE driver_id IS NOT NULL
    UNION ALL SELECT 'fact_constructor_standing', [standing_id], race_id, NULL, constructor_id,
                     NULL, 0, arrived_at FROM standings WHERE constructor_id IS NOT NULL
), judged AS (
    SELECT table_name, l.load_no, row_id,
           e.race_id IS NOT NULL AND coalesce(r.is_held, true)
               OR driver_id IS NOT NULL AND d.kind IS NULL
               OR constructor_id IS NOT NULL AND t.kind IS NULL
               OR status_id IS NOT NULL AND status_id NOT IN (SELECT status_id FROM statuses)
               AS is_held,
           if(seq_no IS NULL, [row_id], [[e.race_id, seq_no], (
               SELECT max([v.member_id, version_no]) FROM loaded_versions v
               WHERE v.kind = coalesce(d.kind, t.kind)
                   AND v.member_id = coalesce(driver_id, constructor_id)
                   AND v.load_no <= l.load_no AND effective_date <= race_date)]) AS grain
    FROM sent e
    JOIN two_loads l ON arrived_at < sees_before
    LEFT JOIN seen_races r ON r.load_no = l.load_no AND r.race_id = e.race_id
    LEFT JOIN known d ON d.load_no = l.load_no AND d.kind = 'driver' AND d.member_id = driver_id
    LEFT JOIN known t
        ON t.load_no = l.load_no AND t.kind = 'constructor' AND t.member_id = constructor_id
    UNION ALL
    SELECT 'dim_race', load_no, [race_id], is_held, [[race_id]] FROM seen_races
), traced AS (
    SELECT *, NOT is_held AND lag(is_held) OVER (PARTITION BY table_name, row_id ORDER BY load_no)
                  AS is_released,
           NOT is_held AND load_no = min(load_no) OVER (PARTITION BY table_name, grain, is_held)
                  AS is_added,
           if(load_no = 1, 1, if(bool_or(is_held) OVER (PARTITION BY load_no), 3, 2)) AS stored_in
    FROM judged
)
SELECT audit_key, table_name,
       if(audit_key = 2 AND (SELECT max(stored_in) FROM traced) = 3, 'Failed', 'Succeeded')
           AS batch_status,
       count(*) FILTER (is_held AND load_no = least(audit_key, 2)) AS held_rows,
       count(*) FILTER (is_released AND stored_in = audit_key) AS released_rows,
       count(*) FILTER (is_added AND stored_in = audit_key) AS rows_added,
       count(*) FILTER (is_added AND stored_in <= audit_key) AS total_rows
FROM (SELECT run::INT AS audit_key,
             unnest(['dim_race', 'fact_race_result', 'fact_qualifying', 'fact_lap_time',
                     'fact_pit_stop', 'fact_driver_standing', 'fact_constructor_standing'])
                 AS table_name
      FROM range(1, 4) runs(run))
LEFT JOIN traced USING (table_name)
GROUP BY audit_key, table_name
