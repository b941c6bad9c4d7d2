SELECT season, nullif(count(result_id), 0) AS entries, sum(scored)::DECIMAL(18, 2) AS points,
       sum(is_win)::BIGINT AS wins, nullif(count(qualify_id), 0) AS qualifying_entries,
       nullif(count(lap), 0) AS lap_count, sum(lap_ms)::BIGINT AS total_lap_ms,
       min(time_ms) AS fastest_lap_ms, nullif(count(stop_no), 0) AS stop_count,
       sum(pit_ms)::BIGINT AS total_pit_ms, nullif(count(standing_id), 0) AS standing_rows,
       max(running_points) AS top_points
FROM (SELECT season, result_id, coalesce(points, 0) AS scored, is_win FROM star_results
      UNION ALL BY NAME SELECT season, qualify_id FROM star_qualifying
      UNION ALL BY NAME SELECT season, lap, time_ms, coalesce(time_ms, 0) AS lap_ms FROM star_laps
      UNION ALL BY NAME SELECT season, stop_no, coalesce(duration_ms, 0) AS pit_ms FROM star_stops
      UNION ALL BY NAME SELECT season, standing_id, points AS running_points FROM star_standings)
GROUP BY season
