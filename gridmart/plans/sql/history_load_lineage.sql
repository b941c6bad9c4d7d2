SELECT load_no AS audit_key, table_name, ['archive', 'live'][load_no] AS source_system,
       'Succeeded' AS batch_status, count(grain) AS stored_rows,
       count(grain) - count(linked_race_id) AS unknown_race_rows,
       if(table_name = 'fact_constructor_standing', NULL, count(grain) - count(driver))
           AS unknown_driver_rows,
       if(table_name = 'fact_driver_standing', NULL, count(grain) - count(team))
           AS unknown_team_rows,
       min(race_date) AS first_race_date, max(race_date) AS last_race_date
FROM (SELECT load_no,
             unnest(['fact_race_result', 'fact_qualifying', 'fact_lap_time', 'fact_pit_stop',
                     'fact_driver_standing', 'fact_constructor_standing']) AS table_name
      FROM two_loads)
LEFT JOIN history_facts USING (load_no, table_name)
GROUP BY load_no, table_name
