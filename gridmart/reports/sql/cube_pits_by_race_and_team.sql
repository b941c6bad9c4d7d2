SELECT ['race', 'season', 'all'][bit_count(grouping(season, race_id)) + 1] AS race_level,
       ['constructor', 'nationality', 'all'][bit_count(grouping(nationality, constructor_id)) + 1]
           AS team_level,
       season, race_id, nationality, constructor_id, count(*) AS stop_count,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_pit_ms, min(duration_ms) AS fastest_stop_ms,
       min(lap) AS earliest_lap, total_pit_ms / stop_count / 1000 AS avg_pit_seconds
FROM star_stops
GROUP BY ROLLUP (season, race_id), ROLLUP (nationality, constructor_id)
HAVING count(*) > 0
