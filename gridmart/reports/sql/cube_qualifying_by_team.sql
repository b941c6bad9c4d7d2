SELECT ['constructor', 'nationality', 'all'][bit_count(grouping(nationality, constructor_id)) + 1]
           AS level,
       nationality, constructor_id, count(*) AS entries, min(quali_position) AS best_position,
       min(q1_ms) AS best_q1_ms, min(q2_ms) AS best_q2_ms, min(q3_ms) AS best_q3_ms,
       min(best_lap_ms) AS best_lap_ms
FROM star_qualifying
GROUP BY ROLLUP (nationality, constructor_id)
HAVING count(*) > 0
