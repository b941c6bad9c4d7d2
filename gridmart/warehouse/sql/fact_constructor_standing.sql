SELECT standing_id, date_key, race_key, constructor_key, standing_position,
       points AS cumulative_points, wins AS cumulative_wins,
       coalesce(is_season_finale, 0) AS is_final_standing
FROM standings s LEFT JOIN race_members USING (race_id) LEFT JOIN team_members USING (constructor_id)
WHERE s.constructor_id IS NOT NULL
