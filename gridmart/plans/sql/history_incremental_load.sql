WITH added AS (
    SELECT table_name, load_no FROM history_facts
    UNION ALL SELECT 'dim_' || kind, load_no FROM loaded_versions
    UNION ALL SELECT 'dim_status', 1 FROM statuses
    UNION ALL SELECT 'dim_date', 1 FROM range(DATE '1950-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
    UNION ALL
    SELECT table_name, if(arrived_at < '2021-07-01', 1, 2)
    FROM (SELECT 'dim_circuit' AS table_name, min(arrived_at) AS arrived_at
          FROM circuits GROUP BY circuit_id
          UNION ALL SELECT unnest(['dim_race', 'fact_race_weekend']), arrived_at FROM races)
), report_rows AS (
    SELECT run::INT AS audit_key,
           unnest(['dim_date', 'dim_status', 'dim_circuit', 'dim_race', 'dim_driver',
                   'dim_constructor', 'fact_race_result', 'fact_qualifying', 'fact_lap_time',
                   'fact_pit_stop', 'fact_driver_standing', 'fact_constructor_standing',
                   'fact_race_weekend']) AS table_name
    FROM range(1, 4) runs(run)
)
SELECT audit_key, table_name, count(*) FILTER (load_no = audit_key) AS rows_added,
       count(*) FILTER (load_no <= audit_key) AS total_rows
FROM report_rows LEFT JOIN added USING (table_name)
GROUP BY ALL
