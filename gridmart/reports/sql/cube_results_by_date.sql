SELECT ['date', 'month', 'quarter', 'year', 'decade', 'all'][
           bit_count(grouping(decade, year, quarter, month, race_date)) + 1] AS level,
       decade, year, quarter, month, race_date, count(*) AS entries,
       coalesce(sum(points), 0)::DECIMAL(18, 2) AS points, coalesce(sum(laps), 0)::BIGINT AS laps,
       sum(is_win)::BIGINT AS wins, sum(is_podium)::BIGINT AS podiums,
       sum(is_finished)::BIGINT AS finishes, min(grid) AS best_grid,
       min(finish_position) AS best_finish, min(time_ms) AS best_race_ms,
       min(fastest_lap_ms) AS best_lap_ms, wins / entries AS win_rate,
       finishes / entries AS finish_rate
FROM (SELECT *, year(race_date)::INT AS year, quarter(race_date)::INT AS quarter,
             month(race_date)::INT AS month
      FROM star_results)
GROUP BY ROLLUP (decade, year, quarter, month, race_date)
HAVING count(*) > 0
