SELECT standing_id, season, full_name, points, wins
FROM star_standings
WHERE standing_position = 1 AND is_season_finale = 1 AND season IS NOT NULL
ORDER BY season DESC, standing_id
