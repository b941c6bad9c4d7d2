SELECT standing_id, date_key, race_key, driver_key, standing_position, points AS cumulative_points,
       wins AS cumulative_wins, coalesce(is_season_finale, 0) AS is_final_standing
FROM standings s LEFT JOIN race_members USING (race_id) LEFT JOIN driver_members USING (driver_id)
WHERE s.driver_id IS NOT NULL
