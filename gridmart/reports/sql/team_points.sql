SELECT constructor_name, sum(points)::DECIMAL(18, 2) AS points, sum(is_win)::BIGINT AS wins
FROM star_results
WHERE season = 2024
GROUP BY constructor_name
ORDER BY 2 DESC NULLS LAST, constructor_name NULLS FIRST
