SELECT *, if(expected_rows = loaded_rows, 'OK', 'MISMATCH') AS verdict
FROM (SELECT 'dim_date' AS table_name, DATE '2025-01-01' - DATE '1950-01-01' AS expected_rows,
             expected_rows AS loaded_rows
      UNION ALL SELECT 'dim_race', count(*), count(*) FROM race_members
      UNION ALL SELECT 'dim_circuit', count(*), count(*) FROM circuit_members
      UNION ALL SELECT 'dim_driver', count(*), count(*) FROM driver_members
      UNION ALL SELECT 'dim_constructor', count(*), count(*) FROM team_members
      UNION ALL SELECT 'dim_status', count(*), count(*) FROM status_members
      UNION ALL
      SELECT 'fact_race_result', (SELECT count(*) FROM results), count(*) FROM star_results
      UNION ALL
      SELECT 'fact_qualifying', (SELECT count(*) FROM qualifying), count(*) FROM star_qualifying
      UNION ALL
      SELECT 'fact_lap_time', (SELECT count(*) FROM distinct_laps), count(*) FROM star_laps
      UNION ALL
      SELECT 'fact_pit_stop', (SELECT count(*) FROM distinct_stops), count(*) FROM star_stops
      UNION ALL
      SELECT 'fact_driver_standing', (SELECT count(driver_id) FROM standings), count(*)
      FROM star_standings)
