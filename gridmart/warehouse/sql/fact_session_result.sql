SELECT session_type_key, result_id,
       row_number() OVER (ORDER BY session_type_key, result_id) AS result_key,
       e.race_id, e.driver_id, points, fastest_lap_rank,
       TRY_CAST(round((race_date - dob) / 365.25, 1) AS DECIMAL(4, 1)) AS driver_age,
       CASE WHEN grid > 0 THEN grid::BIGINT - position_order END AS positions_gained,
       if(finish_position = 1, 1, 0) AS is_win, if(finish_position <= 3, 1, 0) AS is_podium,
       if(grid = 1, 1, 0) AS is_pole, if(points > 0, 1, 0) AS is_points_finish,
       if(nationality_country = country, 1, 0) AS is_home_race,
       if(keyword_group LIKE 'Finished%', 0, 1) AS is_dnf
FROM (SELECT 1 AS session_type_key, * FROM results
      UNION ALL BY NAME SELECT 2 AS session_type_key, * FROM sprint_results) e
LEFT JOIN races USING (race_id)
LEFT JOIN circuit_members USING (circuit_id)
LEFT JOIN driver_members USING (driver_id)
LEFT JOIN status_members USING (status_id)
