SELECT table_name, column_name, row_id, time_text, ms AS time_ms
FROM (SELECT 'qualifying' AS table_name, unnest(['q1', 'q2', 'q3']) AS column_name,
             qualify_id AS row_id, unnest([q1, q2, q3]) AS time_text
      FROM qualifying
      UNION ALL
      SELECT 'results', 'fastest_lap_time', result_id, fastest_lap_time FROM results
      UNION ALL
      SELECT 'sprint_results', 'fastest_lap_time', result_id, fastest_lap_time FROM sprint_results)
JOIN time_texts ON spelled = time_text
