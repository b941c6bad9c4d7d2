SELECT race_id, driver_id, stint_no, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS lap_count, min(time_ms) AS best_lap_ms, avg(time_ms) / 1000 AS avg_lap_seconds
FROM (SELECT *, (SELECT 1 + count(*) FROM distinct_stops s
                 WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap < l.lap
                )::INT AS stint_no
      FROM distinct_laps l)
GROUP BY ALL
