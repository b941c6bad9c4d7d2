SELECT decade, count(*) AS entries, sum(is_finished)::BIGINT AS finishes,
       finishes / entries AS finish_rate
FROM star_results
GROUP BY decade
ORDER BY decade
