SELECT decade, count(*) AS starts, sum(is_win)::BIGINT AS wins,
       ((2000 * wins + starts) // (2 * starts) * 0.1)::DECIMAL(5, 1) AS win_pct
FROM star_results
WHERE grid = 1
GROUP BY decade
ORDER BY decade
