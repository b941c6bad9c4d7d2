SELECT row_number() OVER (ORDER BY sum(is_win) DESC, driver_id)::INT AS place, driver_id, full_name,
       sum(is_win)::BIGINT AS wins, sum(is_podium)::BIGINT AS podiums,
       coalesce(sum(points), 0)::DECIMAL(18, 2) AS points, wins / count(*) AS win_rate
FROM star_results
GROUP BY driver_id, full_name
ORDER BY place
LIMIT 10
