SELECT race_id, driver_id, result_laps, result_ms, coalesce(lap_rows, 0) AS timed_laps, timed_ms,
       coalesce(stop_rows, 0) AS stop_count,
       CASE WHEN result_id IS NULL THEN 'no_result'
            WHEN lap_rows IS NULL THEN 'no_laps'
            WHEN result_laps <> lap_rows THEN 'lap_count_differs'
            WHEN result_ms <> timed_ms THEN 'time_differs'
            ELSE 'ok' END AS verdict
FROM (SELECT race_id, driver_id, result_id, laps AS result_laps, time_ms AS result_ms
      FROM first_results WHERE race_id IS NOT NULL AND driver_id IS NOT NULL)
FULL JOIN (SELECT race_id, driver_id, count(*) AS lap_rows, sum(time_ms)::BIGINT AS timed_ms
           FROM distinct_laps GROUP BY ALL) USING (race_id, driver_id)
FULL JOIN (SELECT race_id, driver_id, count(*) AS stop_rows FROM distinct_stops GROUP BY ALL)
    USING (race_id, driver_id)
