SELECT ['status', 'status_group', 'all'][bit_count(grouping(coarse_group, status_id)) + 1] AS level,
       coarse_group AS status_group, status_id, count(*) AS entries,
       coalesce(sum(laps), 0)::BIGINT AS laps, coalesce(sum(points), 0)::DECIMAL(18, 2) AS points
FROM star_results
GROUP BY ROLLUP (coarse_group, status_id)
HAVING count(*) > 0
