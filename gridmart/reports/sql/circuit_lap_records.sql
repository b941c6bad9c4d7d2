SELECT circuit_name, country, (min(time_ms) * 0.001)::DECIMAL(10, 3) AS best_lap_seconds
FROM star_laps
GROUP BY ALL
ORDER BY best_lap_seconds NULLS LAST, circuit_name NULLS FIRST, country NULLS FIRST
