SELECT result_id, date_key, race_key, circuit_key, driver_key, constructor_key, status_key, grid,
       finish_position, points, laps, time_ms, fastest_lap_ms, is_win, is_podium, is_finished
FROM star_results
