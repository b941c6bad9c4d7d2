SELECT standing_id, season, full_name, points, wins
FROM standings JOIN race_members USING (race_id) JOIN driver_members USING (driver_id)
WHERE standing_position = 1 AND is_season_finale = 1
ORDER BY season DESC NULLS LAST, standing_id
