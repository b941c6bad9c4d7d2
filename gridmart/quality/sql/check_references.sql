WITH children AS (
    SELECT 'races' AS child_table, circuit_id FROM races
    UNION ALL BY NAME
    SELECT 'results' AS child_table, race_id, driver_id, constructor_id, status_id FROM results
    UNION ALL BY NAME
    SELECT 'sprint_results' AS child_table, race_id, driver_id, constructor_id, status_id
    FROM sprint_results
    UNION ALL BY NAME
    SELECT 'qualifying' AS child_table, race_id, driver_id, constructor_id FROM qualifying
    UNION ALL BY NAME
    SELECT 'lap_times' AS child_table, race_id, driver_id FROM lap_times
    UNION ALL BY NAME
    SELECT 'pit_stops' AS child_table, race_id, driver_id FROM pit_stops
    UNION ALL BY NAME
    SELECT 'standings' AS child_table, race_id, driver_id, constructor_id FROM standings
)
SELECT child_table, column_name, missing_id, count(*) AS orphan_rows
FROM (UNPIVOT children ON circuit_id, race_id, driver_id, constructor_id, status_id
      INTO NAME column_name VALUE missing_id)
WHERE CASE column_name
          WHEN 'circuit_id' THEN missing_id NOT IN (SELECT circuit_id FROM circuits)
          WHEN 'race_id' THEN missing_id NOT IN (SELECT race_id FROM races)
          WHEN 'driver_id' THEN missing_id NOT IN (SELECT driver_id FROM drivers)
          WHEN 'constructor_id' THEN missing_id NOT IN (SELECT constructor_id FROM constructors)
          ELSE missing_id NOT IN (SELECT status_id FROM statuses) END
GROUP BY ALL
