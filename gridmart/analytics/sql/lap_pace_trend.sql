SELECT circuit_id, season, n AS lap_count,
       (n * xy - x * y) / nullif(n * xx - x * x, 0) AS slope_ms_per_lap,
       (y * xx - x * xy) / nullif(n * xx - x * x, 0) AS intercept_ms
FROM (SELECT circuit_id, season, count(*) AS n, sum(lap) AS x, sum(time_ms) AS y,
             sum(lap::BIGINT * lap) AS xx, sum(lap::BIGINT * time_ms) AS xy
      FROM distinct_laps
      ANTI JOIN pit_stops USING (race_id, driver_id, lap)
      JOIN races USING (race_id)
      WHERE time_ms IS NOT NULL AND lap > 1
      GROUP BY ALL)
