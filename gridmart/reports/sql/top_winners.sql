SELECT row_number() OVER (ORDER BY sum(is_win) DESC, full_name NULLS FIRST)::INT AS place, full_name,
       sum(is_win)::BIGINT AS wins, sum(is_podium)::BIGINT AS podiums,
       sum(points)::DECIMAL(18, 2) AS points
FROM star_results
GROUP BY full_name
ORDER BY place
LIMIT 10
