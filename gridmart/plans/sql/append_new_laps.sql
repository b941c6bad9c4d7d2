SELECT race_id, driver_id, seq_no AS lap, load_no AS audit_key,
       coalesce(linked_race_id, -1) AS linked_race_id, coalesce(driver[1], -1) AS linked_driver_id,
       coalesce(driver[2], -1)::INT AS linked_version_no, time_ms
FROM history_facts
WHERE table_name = 'fact_lap_time'
