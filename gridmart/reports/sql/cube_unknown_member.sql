SELECT coalesce(e.code, 'Unknown') AS code, if(e.code IS NULL, 1, 0) AS is_unknown,
       count(*) AS entries, sum(is_win)::BIGINT AS wins,
       coalesce(sum(points), 0)::DECIMAL(18, 2) AS points
FROM star_results e
GROUP BY e.code
