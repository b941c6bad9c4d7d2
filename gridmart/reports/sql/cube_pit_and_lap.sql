SELECT season, stop_count, avg_pit_seconds, fastest_lap_ms
FROM (SELECT season, count(*) AS stop_count,
             coalesce(sum(duration_ms), 0) / count(*) / 1000 AS avg_pit_seconds
      FROM star_stops GROUP BY season)
FULL JOIN (SELECT season, min(time_ms) AS fastest_lap_ms FROM star_laps GROUP BY season)
    USING (season)
WHERE season BETWEEN 2011 AND 2024 AND coalesce(stop_count, fastest_lap_ms) IS NOT NULL
ORDER BY season
