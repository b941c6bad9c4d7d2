SELECT coarse_group AS status_group, status_text, count(*) AS entries
FROM star_results
WHERE year(race_date) BETWEEN 1980 AND 1989
GROUP BY ALL
ORDER BY entries DESC, status_text NULLS FIRST
