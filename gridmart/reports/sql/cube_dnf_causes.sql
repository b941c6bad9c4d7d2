SELECT status_id, status_text, count(*) AS entries,
       row_number() OVER (ORDER BY count(*) DESC, status_id)::INT AS place
FROM star_results
WHERE season = 2024 AND is_finished = 0
GROUP BY status_id, status_text
ORDER BY place
