WITH origins(table_name, file_name, race_field, driver_field) AS (
    VALUES ('dim_circuit', 'circuits.csv', NULL, NULL), ('dim_race', 'races.csv', NULL, NULL),
           ('dim_driver', 'drivers.csv', NULL, NULL), ('dim_status', 'statuses.csv', NULL, NULL),
           ('dim_constructor', 'constructors.csv', NULL, NULL),
           ('fact_result', 'results.csv', 2, 3), ('fact_result', 'sprint_results.csv', 2, 3),
           ('fact_qualifying', 'qualifying.csv', 2, 3), ('fact_lap_time', 'lap_times.csv', 1, 2),
           ('fact_pit_stop', 'pit_stops.csv', 1, 2),
           ('fact_driver_standing', 'driver_standings.csv', 2, 3),
           ('fact_constructor_standing', 'constructor_standings.csv', 2, NULL)
)
SELECT table_name, count(l.line_no) AS row_count,
       if(race_field IS NULL, NULL, count(l.line_no) - count(r.line_no)) AS null_race_keys,
       if(driver_field IS NULL, NULL, count(l.line_no) - count(d.line_no)) AS null_driver_keys
FROM origins o
LEFT JOIN loaded_lines l ON l.file_name = o.file_name
LEFT JOIN loaded_lines r ON r.file_name = 'races.csv' AND r.ids[1] = l.ids[race_field]
LEFT JOIN loaded_lines d ON d.file_name = 'drivers.csv' AND d.ids[1] = l.ids[driver_field]
GROUP BY table_name, race_field, driver_field
UNION ALL
SELECT 'dim_session_type', 2, NULL, NULL
UNION ALL
SELECT 'dim_date',
       coalesce(make_date(year(max(dates[6])) + 1, 1, 1) - make_date(year(min(dates[6])), 1, 1), 0),
       NULL, NULL
FROM loaded_lines WHERE file_name = 'races.csv'
