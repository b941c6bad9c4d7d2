WITH stated(source_table, star_table, expected_rows) AS (
    VALUES ('seasons', NULL, 75), ('circuits', 'dim_circuit', 77),
           ('constructors', 'dim_constructor', 212), ('drivers', 'dim_driver', 861),
           ('statuses', 'dim_status', 139), ('races', 'dim_race', 1125),
           ('results', 'fact_race_result', 26759), ('sprint_results', NULL, 360),
           ('qualifying', 'fact_qualifying', 10494), ('lap_times', 'fact_lap_time', 589081),
           ('pit_stops', 'fact_pit_stop', 11371), ('driver_standings', 'fact_driver_standing', 34863),
           ('constructor_standings', NULL, 13391), ('constructor_results', NULL, 12625)
), loaded AS (
    SELECT file_name[:-5] AS source_table, ids, dates FROM loaded_lines
), judged AS (
    SELECT e.source_table,
           year(r.dates[6]) BETWEEN 1950 AND 2024 AND d.ids IS NOT NULL AND CASE e.source_table
               WHEN 'driver_standings' THEN true
               WHEN 'lap_times' THEN c.ids IS NOT NULL
               WHEN 'results' THEN c.ids IS NOT NULL AND t.ids IS NOT NULL AND s.ids IS NOT NULL
               ELSE c.ids IS NOT NULL AND t.ids IS NOT NULL END AS is_linked
    FROM (SELECT *, if(source_table IN ('lap_times', 'pit_stops'), ids, ids[2:]) AS refs FROM loaded) e
    LEFT JOIN (SELECT ids[2] AS race, ids[3] AS driver, min(ids[4]) AS team
               FROM loaded WHERE source_table = 'results' GROUP BY ALL)
        ON race = refs[1] AND driver = refs[2]
    LEFT JOIN loaded r ON r.source_table = 'races' AND r.ids[1] = refs[1]
    LEFT JOIN loaded c ON c.source_table = 'circuits' AND c.ids[1] = r.ids[4]
    LEFT JOIN loaded d ON d.source_table = 'drivers' AND d.ids[1] = refs[2]
    LEFT JOIN loaded t ON t.source_table = 'constructors'
        AND t.ids[1] = if(e.source_table = 'pit_stops', team, refs[3])
    LEFT JOIN loaded s ON s.source_table = 'statuses' AND s.ids[1] = e.ids[18]
), counted AS (
    SELECT unnest(['source', 'star']) AS layer, unnest([source_table, star_table]) AS table_name,
           expected_rows::BIGINT AS expected_rows, unnest([in_source, in_star]) AS loaded_rows
    FROM (SELECT s.*, count(j.source_table) AS in_source,
                 count(j.source_table) FILTER (is_linked OR star_table LIKE 'dim%') AS in_star
          FROM stated s LEFT JOIN judged j ON j.source_table = s.source_table GROUP BY ALL)
    UNION ALL SELECT 'star', 'dim_date', 27394, DATE '2025-01-01' - DATE '1950-01-01'
)
SELECT *, loaded_rows - expected_rows AS difference, if(difference = 0, 'OK', 'MISMATCH') AS verdict
FROM counted WHERE table_name IS NOT NULL
