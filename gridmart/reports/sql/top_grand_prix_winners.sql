SELECT row_number() OVER (ORDER BY wins DESC, full_name NULLS FIRST)::INT AS place, *
FROM (SELECT full_name, count(*) FILTER (finish_position = 1) AS wins,
             count(*) FILTER (finish_position <= 3) AS podiums,
             sum(points)::DECIMAL(18, 2) AS points
      FROM results JOIN driver_members USING (driver_id)
      GROUP BY full_name)
ORDER BY place
LIMIT 10
