SELECT qualify_id, race_key, driver_key, constructor_key, quali_position, q1_ms, q2_ms, q3_ms,
       best_lap_ms, gap_ms, gap_pct,
       if(q2_ms IS NULL, 0, 1) AS reached_q2, if(q3_ms IS NULL, 0, 1) AS reached_q3
FROM qualifying_gaps
LEFT JOIN race_members USING (race_id)
LEFT JOIN driver_members USING (driver_id)
LEFT JOIN team_members USING (constructor_id)
