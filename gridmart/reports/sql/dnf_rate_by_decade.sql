SELECT decade, count(*) AS entries, sum(is_finished)::BIGINT AS finishes, entries - finishes AS dnfs,
       ((2000 * dnfs + entries) // (2 * entries) * 0.1)::DECIMAL(5, 1) AS dnf_pct,
       finishes / entries AS finish_rate
FROM star_results
GROUP BY decade
ORDER BY decade
