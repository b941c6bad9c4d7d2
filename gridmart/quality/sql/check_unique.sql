SELECT fact, race_id, member_id, seq_no, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows
FROM (SELECT 'lap_time' AS fact, race_id, driver_id AS member_id, lap AS seq_no,
             CAST(t AS VARCHAR) AS whole_row
      FROM lap_times t
      UNION ALL
      SELECT 'pit_stop', race_id, driver_id, stop_no, CAST(t AS VARCHAR) FROM pit_stops t
      UNION ALL
      SELECT 'qualifying', race_id, driver_id, NULL, CAST(t AS VARCHAR) FROM qualifying t
      UNION ALL
      SELECT 'driver_standing', race_id, driver_id, NULL, CAST(t AS VARCHAR) FROM standings t
      UNION ALL
      SELECT 'constructor_standing', race_id, constructor_id, NULL, CAST(t AS VARCHAR)
      FROM standings t)
WHERE race_id IS NOT NULL AND member_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
