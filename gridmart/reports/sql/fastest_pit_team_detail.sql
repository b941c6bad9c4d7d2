SELECT season, constructor_name, (mean_ms * 0.001)::DECIMAL(10, 3) AS avg_seconds, stops
FROM (SELECT season, constructor_name, count(*) AS stops,
             (sum(duration_ms) // nullif(count(duration_ms), 0))::BIGINT AS mean_ms
      FROM distinct_stops
      JOIN races USING (race_id)
      JOIN first_results USING (race_id, driver_id)
      JOIN team_members USING (constructor_id)
      WHERE coalesce(duration_ms, 0) <= 60000
      GROUP BY ALL)
WHERE stops >= 20
QUALIFY rank() OVER (PARTITION BY season ORDER BY mean_ms NULLS FIRST) = 1
ORDER BY season NULLS FIRST, constructor_name NULLS FIRST
