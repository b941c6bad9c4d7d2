SELECT row_number() OVER (ORDER BY coalesce(sum(points), 0) DESC, constructor_id)::INT AS place,
       constructor_id, constructor_name, coalesce(sum(points), 0)::DECIMAL(18, 2) AS points,
       sum(is_win)::BIGINT AS wins
FROM star_results
WHERE season = 2024
GROUP BY constructor_id, constructor_name
ORDER BY place
LIMIT 5
