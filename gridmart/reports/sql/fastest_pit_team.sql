SELECT season, constructor_name, round(mean_ms * 0.001, 2)::DECIMAL(10, 2) AS avg_seconds
FROM (SELECT season, constructor_name, (sum(duration_ms) // count(*))::BIGINT AS mean_ms
      FROM star_stops
      WHERE duration_ms <= 60000
      GROUP BY ALL
      HAVING count(*) >= 20)
QUALIFY mean_ms = min(mean_ms) OVER (PARTITION BY season)
ORDER BY season NULLS FIRST, constructor_name NULLS FIRST
