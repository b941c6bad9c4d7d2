SELECT season_decade AS decade, count(*) AS starts, count(*) FILTER (finish_position = 1) AS wins,
       ((2000 * wins + starts) // (2 * starts) * 0.1)::DECIMAL(5, 1) AS win_pct
FROM results JOIN race_members USING (race_id)
WHERE grid = 1
GROUP BY season_decade
ORDER BY decade NULLS FIRST
