SELECT ['circuit', 'city', 'country', 'all'][bit_count(grouping(country, city, circuit_id)) + 1]
           AS level,
       country, city, circuit_id, count(*) AS lap_count,
       coalesce(sum(time_ms), 0)::BIGINT AS total_lap_ms, min(time_ms) AS fastest_lap_ms,
       min(lap_position) AS best_position, total_lap_ms / lap_count / 1000 AS avg_lap_seconds
FROM star_laps
GROUP BY ROLLUP (country, city, circuit_id)
HAVING count(*) > 0
