SELECT level, member, count(DISTINCT [parent]) AS parent_count, count(*) AS id_count
FROM (SELECT 'city' AS level, city AS member, country AS parent FROM circuit_members
      UNION ALL SELECT 'driver', full_name, nationality FROM driver_members
      UNION ALL SELECT 'constructor', constructor_name, nationality FROM team_members)
WHERE member IS NOT NULL
GROUP BY ALL
HAVING parent_count > 1
