WITH sent AS (
    SELECT 'results' AS fact, race_id, driver_id, constructor_id FROM results
    UNION ALL SELECT 'qualifying', race_id, driver_id, constructor_id FROM qualifying
    UNION ALL SELECT 'laps', race_id, driver_id, NULL FROM distinct_laps
    UNION ALL SELECT 'stops', race_id, driver_id, constructor_id
              FROM distinct_stops LEFT JOIN first_results USING (race_id, driver_id)
    UNION ALL SELECT 'driver_standings', race_id, driver_id, NULL
              FROM standings WHERE driver_id IS NOT NULL
), held AS (
    SELECT 'star' AS warehouse, 'results' AS fact, race_id, driver_id, constructor_id
    FROM star_results
    UNION ALL SELECT 'star', 'qualifying', race_id, driver_id, constructor_id FROM star_qualifying
    UNION ALL SELECT 'star', 'laps', race_id, driver_id, NULL FROM star_laps
    UNION ALL SELECT 'star', 'stops', race_id, driver_id, constructor_id FROM star_stops
    UNION ALL SELECT 'star', 'driver_standings', race_id, driver_id, NULL FROM star_standings
    UNION ALL
    SELECT 'enriched', fact, r.race_id, d.driver_id, t.constructor_id
    FROM sent
    LEFT JOIN races r ON r.race_id = sent.race_id
    LEFT JOIN driver_members d ON d.driver_id = sent.driver_id
    LEFT JOIN team_members t ON t.constructor_id = sent.constructor_id
    UNION ALL
    SELECT 'history', fact, linked_race_id, driver[1], if(fact = 'laps', NULL, team[1])
    FROM history_facts
    JOIN (VALUES ('fact_race_result', 'results'), ('fact_qualifying', 'qualifying'),
                 ('fact_lap_time', 'laps'), ('fact_pit_stop', 'stops'),
                 ('fact_driver_standing', 'driver_standings')) AS names(table_name, fact)
        USING (table_name)
    WHERE fact <> 'results' OR row_id[1] = 1
)
SELECT fact, race_id, driver_id, constructor_id, count(*) FILTER (warehouse = 'star') AS star_rows,
       count(*) FILTER (warehouse = 'enriched') AS enriched_rows,
       count(*) FILTER (warehouse = 'history') AS history_rows
FROM held
GROUP BY ALL
HAVING star_rows <> enriched_rows OR star_rows <> history_rows
