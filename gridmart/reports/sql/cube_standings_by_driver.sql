SELECT ['driver', 'nationality', 'all'][bit_count(grouping(nationality, driver_id)) + 1]
           AS driver_level,
       if(grouping(season) = 0, 'season', 'all') AS race_level, nationality, driver_id, season,
       count(*) AS standing_rows, min(standing_position) AS best_position,
       max(points) AS top_points, max(wins) AS top_wins
FROM star_standings
GROUP BY ROLLUP (nationality, driver_id), ROLLUP (season)
HAVING count(*) > 0
