SELECT r.ints[2] AS season, t.ids[1] AS constructor_id, t.texts[3] AS constructor_name,
       count(*) AS entries, count(*) FILTER (e.ints[7] = 1) AS wins,
       coalesce(sum(TRY_CAST(e.numerals[10] AS DECIMAL(6, 2))), 0)::DECIMAL(18, 2) AS points
FROM loaded_lines e
JOIN loaded_lines r ON r.file_name = 'races.csv' AND r.ids[1] = e.ids[2]
JOIN loaded_lines c ON c.file_name = 'circuits.csv' AND c.ids[1] = r.ids[4]
JOIN loaded_lines d ON d.file_name = 'drivers.csv' AND d.ids[1] = e.ids[3]
JOIN loaded_lines t ON t.file_name = 'constructors.csv' AND t.ids[1] = e.ids[4]
JOIN loaded_lines s ON s.file_name = 'statuses.csv' AND s.ids[1] = e.ids[18]
WHERE e.file_name = 'results.csv' AND year(r.dates[6]) BETWEEN 1950 AND 2024
GROUP BY 1, 2, 3
