SELECT if(nationality_country = country, 1, 0) AS is_home_race, count(*) AS entries,
       avg(points) AS avg_points,
       ((20000 * count(*) FILTER (finish_position <= 3) + entries) // (2 * entries)
        * 0.01)::DECIMAL(5, 2) AS podium_pct
FROM results
JOIN races USING (race_id)
LEFT JOIN circuit_members USING (circuit_id)
LEFT JOIN driver_members USING (driver_id)
WHERE season >= 2010
GROUP BY 1
