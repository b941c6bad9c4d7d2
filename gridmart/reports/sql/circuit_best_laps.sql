SELECT circuit_name, (min(time_ms) * 0.001)::DECIMAL(10, 3) AS best_lap_seconds
FROM lap_times JOIN races USING (race_id) JOIN circuit_members USING (circuit_id)
GROUP BY ALL
ORDER BY circuit_name NULLS FIRST
