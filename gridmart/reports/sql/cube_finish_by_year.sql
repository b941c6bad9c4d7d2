SELECT y::INT AS year, nullif(count(result_id), 0) AS entries,
       sum(is_finished) / entries AS finish_rate
FROM range(1980, 1990) years(y) LEFT JOIN star_results ON year(race_date) = y
GROUP BY y
ORDER BY y
