SELECT driver_id, full_name, entries, wins, points, best_finish, wins / entries AS win_rate,
       lap_count, avg_lap_seconds
FROM driver_members
LEFT JOIN (SELECT driver_id, count(*) AS entries, sum(is_win)::BIGINT AS wins,
                  coalesce(sum(points), 0)::DECIMAL(18, 2) AS points,
                  min(finish_position) AS best_finish
           FROM star_results GROUP BY driver_id) USING (driver_id)
LEFT JOIN (SELECT driver_id, count(*) AS lap_count,
                  coalesce(sum(time_ms), 0) / count(*) / 1000 AS avg_lap_seconds
           FROM star_laps GROUP BY driver_id) USING (driver_id)
